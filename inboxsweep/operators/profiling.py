"""Column profile of stored tables: the counterpart of pandas' ``DataFrame.info``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, column_name): Spark type, non-null count and row count.

    Each table is scanned once: a single global aggregate counts rows and the
    non-null values of every column (partial counts per task, one final row),
    which is then unpivoted.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                        *[F.count(F.col(f"`{c}`")).alias(f"nn{i}") for i, c in enumerate(cols)])
        entries = F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                     F.col(f"nn{i}").alias("non_null"))
            for i, c in enumerate(cols)])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(entries), "row_count"))
    return reduce(DataFrame.unionByName, parts)
