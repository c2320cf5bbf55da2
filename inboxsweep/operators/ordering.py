"""Positions (1, 2, 3 ...) in a sort order, without gathering a group in one task.

``row_number()`` over a window sends each whole partition-by group to one
task, which breaks down when one owner holds a large share of the rows.
:func:`positions` numbers rows in three distributed steps instead:

1. range-partition on (group keys, order keys), so a large group is cut into
   consecutive slices that live in different tasks;
2. number the rows inside each (slice, group) and count them;
3. add to each row the sizes of the same group's earlier slices; that table
   has at most one row per (slice, group), i.e. a few rows per shuffle
   partition.

The sliced rows are checkpointed (reliably, to the session's checkpoint
folder) before they are numbered and counted: range bounds come from a
sample, and the two uses must see the same slices even if a task is re-run
after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxsweep.session import checkpoint_root


def positions(df: DataFrame, order: Sequence[Column | str], partition_by: Sequence[str] = (),
              name: str = "position", num_slices: int | None = None) -> DataFrame:
    """``df`` with column ``name``: the 1-based position of each row in ``order`` within ``partition_by``.

    ``order`` should be unique within a group; ties get distinct positions in
    an unspecified order.
    """
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    part = list(partition_by)
    checkpoint_root(spark)
    sliced = (df.repartitionByRange(n, *[F.col(c) for c in part], *order_cols)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    numbered = sliced.withColumn("_local", F.row_number().over(
        Window.partitionBy("_slice", *part).orderBy(*order_cols)))
    sizes = numbered.groupBy("_slice", *part).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*part).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", *part, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(offsets, ["_slice", *part])
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_slice", "_local", "_offset"))
