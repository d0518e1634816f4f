"""The memory that texts take in Python workers: small batches, and giving back what a task has used."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import SparkSession

#: Texts of a corpus are thousands of characters long, so Spark's usual 10,000 rows would fill hundreds of megabytes.
ROWS = 1000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def keep_small(spark: SparkSession) -> None:
    """Let the session's batches have ``ROWS`` rows at most; a smaller setting stays.

    Spark reads the setting when a query runs, which may be after the job that made it has returned, so it is not set back.
    """
    if not 0 < int(spark.conf.get(_SETTING)) <= ROWS:
        spark.conf.set(_SETTING, str(ROWS))


def give_back() -> None:
    """Return freed memory to the system at the end of a task, since a worker may idle beside the next tasks for a minute."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
