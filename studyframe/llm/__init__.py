"""Operators for preparing text corpora for language-model training.

Each module holds one operator that works on plain DataFrames; :mod:`studyframe.llm.jobs` applies
them to the ``documents``, ``pages``, ``benchmark`` and ``labels`` tables of a data folder.
"""
