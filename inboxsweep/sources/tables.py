"""Scans of the service's stored tables.

Every table is read with its declared schema, so a file with drifting types
fails loudly instead of being re-inferred, and Catalyst can prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from inboxsweep.schemas import TABLES
from inboxsweep.session import work_dir


def table_path(data_dir: str, name: str) -> str:
    """Location of stored table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (``accounts``, ``inbox_messages`` ...) from ``data_dir``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new work folder and read back, so that several uses compute it once."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one stored table as a file stream.

    The stream watches ``data_dir`` for files named ``<name>*.parquet``: the
    stored table itself, and any later file of the same table (for example
    ``status_log-000123.parquet``) becomes a new micro-batch.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(os.path.join(data_dir, f"{name}*.parquet"))
