"""Approximate and summary statistics over the inbox.

Each statistic is built per map task and merged in a partial/final
aggregate (a theta sketch, a histogram of thread lengths, per-sender
counts), so a very active owner or sender never needs all of its rows in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxsweep.operators.inbox import unique_messages


def approx_distinct_senders(messages: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Distinct non-null senders per owner: exact up to 2 ** ``lg_entries``, beyond that a theta sketch's estimate."""
    sketch = F.theta_sketch_agg("sender", lg_entries)
    return messages.groupBy("owner_id").agg(F.theta_sketch_estimate(sketch).cast("double").alias("approx_senders"))


def approx_thread_length_quantiles(per_thread: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                   names: tuple[str, ...] = ("p50", "p90", "p99")) -> DataFrame:
    """Median, 90th and 99th percentile thread length per owner, by nearest rank.

    Thread lengths are small integers, so an owner's lengths compress into a
    histogram of (length, threads) pairs: a partial aggregate that is far
    smaller than the threads themselves.  A running sum over that histogram
    gives the rank range each length occupies, and the answer for ``q`` is the
    observed length at rank ``round(q * threads)`` (clamped to 1..threads),
    i.e. the rank nearest to the exact rank.  This is exact, and the only
    per-owner step works on the histogram, never on the owner's threads.
    """
    hist = per_thread.groupBy("owner_id", "message_count").agg(F.count(F.lit(1)).alias("threads"))
    by_length = Window.partitionBy("owner_id").orderBy("message_count")
    hist = (hist.withColumn("upto", F.sum("threads").over(by_length.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("total", F.sum("threads").over(Window.partitionBy("owner_id"))))

    def at(q: float):
        rank = F.greatest(F.lit(1), F.least(F.col("total"), F.round(F.col("total") * q)))
        return F.min(F.when(F.col("upto") >= rank, F.col("message_count"))).cast("double")

    return hist.groupBy("owner_id").agg(*[at(q).alias(n) for q, n in zip(quantiles, names)])


def heavy_hitter_senders(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Senders of at least ``share`` of all distinct messages, across owners.

    Counts are exact: distinct messages are counted per sender (null senders
    as one group) with partial aggregates, so only one row per sender and map
    task is shuffled.  The total is the sum of that same aggregate, computed
    as a scalar subquery that reuses its shuffle, so the messages are read
    and de-duplicated once.  Null senders are dropped through their count
    rather than by a filter on ``sender``, which Spark would push below the
    shared aggregate.  ``approx_count`` is a double so that a sketch could
    replace the exact count without changing the output.
    """
    if share <= 0:
        raise ValueError("share must be positive")
    per_sender = (unique_messages(messages.select("msg_id", "sender"))
                  .groupBy("sender").agg(F.count(F.lit(1)).alias("n")))
    total = per_sender.agg(F.sum("n")).scalar()
    counted = per_sender.select("sender", F.when(F.col("sender").isNotNull(), F.col("n")).otherwise(F.lit(0))
                                .cast("double").alias("approx_count"))
    return counted.filter(F.col("approx_count") >= F.lit(share) * total)
