"""Reading and writing the study's Parquet tables, and the shared scratch folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from studyframe.sources import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<root>/<name>.parquet``, with its fixed schema if known."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder: the session's checkpoint directory.

    A local session without one gets a folder of its own under the system temporary directory. A
    cluster's session must name a folder that all its machines share.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not context.getCheckpointDir() and not re.match(r"local(\[|$)", context.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not context.getCheckpointDir():
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="studyframe-"))
    return (configured or context.getCheckpointDir()).rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder location under the shared scratch folder, unique to this call."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Plain filesystem path of a ``file:`` URI; other locations are returned unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a table as Parquet and return it read back, which also cuts the lineage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
