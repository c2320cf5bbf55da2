"""Connected components of a graph of any size, given as links between ids.

Each task first joins the links it holds with a union-find forest, which turns long chains and
repeated links into a few stars.  Rounds of star contraction then join the stars of different
tasks: every node's neighbours are tied to the smallest of them until nothing changes.  A node
with many neighbours costs one partial minimum per task, and that minimum is sent to its links.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxsweep.llm.common import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])


#: Nodes that have at least this fraction of all links are broadcast: twice as many rows of 24 bytes at most.
LARGE_NODES = 10_000


def _forest(batches):
    """Union-find over one task's links: each node with the smallest node it is joined to."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    pairs = [(x, root(x)) for x in list(parent)]
    pairs = [p for p in pairs if p[0] != p[1]]
    for at in range(0, len(pairs), 100_000):
        part = pairs[at : at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in part], pa.int64()) for k in (0, 1)], ["hi", "lo"])


def _with_least(links: DataFrame, total: int) -> DataFrame:
    """``links`` with the smallest neighbour of ``hi`` as ``least``; the links of a large node stay in their tasks."""
    least = links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"), F.count("*").alias("n"))
    is_large = F.col("n") * LARGE_NODES >= total
    large, small = F.broadcast(least.where(is_large)), least.where(~is_large)
    at_node = F.col("hi") == F.col("node")
    return (links.join(large, at_node).unionByName(links.join(large, at_node, "left_anti").join(small, at_node))
            .select("hi", "lo", "least"))


def _tie_larger(links: DataFrame, total: int) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    return _with_least(both, total).where("lo > hi").select(F.col("lo").alias("hi"), F.least("hi", "least").alias("lo"))


def _tie_smaller(links: DataFrame, total: int) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of these."""
    tied = F.explode(F.array("hi", "lo")).alias("hi")
    return _with_least(links, total).select(tied, F.col("least").alias("lo")).where("hi > lo")


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for each id in the two id columns of ``links``, its component's smallest id left out.

    Links of an id to itself and nulls have no effect; an empty table gives an empty result.
    """
    a, b = links.columns[:2]
    links = links.select(F.col(a).cast("long").alias("hi"), F.col(b).cast("long").alias("lo")).dropna()
    links = stored(links.mapInArrow(_forest, "hi long, lo long").distinct(), "links")

    def state(df: DataFrame):
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())

    before = state(links)
    while before[0]:
        links = stored(_tie_larger(links, before[0]).distinct(), "larger")
        links = stored(_tie_smaller(links, before[0]).distinct(), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
