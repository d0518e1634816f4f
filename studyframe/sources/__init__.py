"""Sources and sinks: Parquet tables, CSV file trees and file listings."""

from studyframe.sources import tables

__all__ = ["tables"]
