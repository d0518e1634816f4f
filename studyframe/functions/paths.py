"""Predicates and extractors over root-relative file paths of the study's upload folder.

The folder layout carries meaning: ``<participant>/final/<file>`` holds the files to read,
``<participant>/notes/`` holds cumulative autosaves, and the subtrees ``DQ`` and ``Dry runs``
hold data that is never analysed. The tests run on every row of large raw tables, so they use
segment extraction and comparisons rather than backtracking regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyframe import config

DIGITS = "0123456789"
SESSION_IN_NAME = r"_D([0-9]+)S([0-9]+)_"


def is_digits(col: Column) -> Column:
    """Non-empty text of ASCII digits only."""
    return (col != "") & (F.translate(col, DIGITS, "") == "")


def segment_from_end(path: Column, k: int) -> Column:
    """The k-th path segment counted from the end (1 = file name); the first segment if fewer."""
    return F.substring_index(F.substring_index(path, "/", -k), "/", 1)


def file_name(path: Column) -> Column:
    """Last path segment."""
    return F.substring_index(path, "/", -1)


def top_folder(path: Column) -> Column:
    """First path segment."""
    return F.substring_index(path, "/", 1)


def in_excluded_subtree(path: Column) -> Column:
    """Some segment of the path is ``DQ`` or ``Dry runs``."""
    wrapped = F.concat(F.lit("/"), path, F.lit("/"))
    hit = None
    for folder in config.EXCLUDED_FOLDERS:
        term = wrapped.contains(f"/{folder}/")
        hit = term if hit is None else hit | term
    return hit


def _in_digit_final_folder(path: Column) -> Column:
    """The file sits in a ``final`` folder whose parent folder is all digits (any depth)."""
    return ((segment_from_end(path, 2) == "final") & is_digits(segment_from_end(path, 3))
            & path.contains("/final/"))


def is_response_file(path: Column) -> Column:
    """A survey-response file the loaders read: in ``<digits>/final/`` at any depth, outside the
    excluded subtrees, named ``*responses_final*.csv`` (case-sensitive)."""
    name = file_name(path)
    return (_in_digit_final_folder(path) & name.contains("responses_final") & name.endswith(".csv")
            & ~in_excluded_subtree(path))


def response_participant_folder(path: Column) -> Column:
    """The all-digit folder above ``final``."""
    return segment_from_end(path, 3)


def is_top_final_file(path: Column) -> Column:
    """Any file directly in a top-level ``<digits>/final/`` folder."""
    top = top_folder(path)
    name = file_name(path)
    return is_digits(top) & (name != "") & (path == F.concat(top, F.lit("/final/"), name))


def is_note_file(path: Column) -> Column:
    """A final moderator-notes file: top level, ``.csv`` name containing ``notes`` in any case."""
    name = file_name(path)
    return is_top_final_file(path) & name.endswith(".csv") & F.lower(name).contains("notes")


def session_from_name(name: Column) -> tuple[Column, Column]:
    """Study day and daily session from the first ``_D<d>S<s>_`` in a file name, else NULLs."""
    day = F.nullif(F.regexp_extract(name, SESSION_IN_NAME, 1), F.lit(""))
    session = F.nullif(F.regexp_extract(name, SESSION_IN_NAME, 2), F.lit(""))
    return day.try_cast("int"), session.try_cast("int")


def folder_number(folder: Column) -> Column:
    """Numeric value of an all-digit folder name, as used by the exclusion tracker."""
    return F.when(is_digits(folder), folder.try_cast("bigint"))


def numeric_text_order(col: Column) -> list[Column]:
    """Sort keys that order all-digit texts by numeric value, whatever their length."""
    trimmed = F.regexp_replace(col, r"^0+(?=.)", "")
    return [F.length(trimmed), trimmed, col]
