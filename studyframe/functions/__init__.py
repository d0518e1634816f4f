"""Column-level building blocks: each function maps Columns to a Column and stays JVM-side."""

from studyframe.functions import exam, labels, paths, text

__all__ = ["exam", "labels", "paths", "text"]
