"""Distributed positions equal a plain sort, also when one group holds most rows."""

import random

from pyspark.sql import functions as F

from inboxsweep.operators.ordering import positions


def test_positions_match_sorted_order(spark):
    rng = random.Random(3)
    rows = [(1 if rng.random() < 0.6 else rng.randint(2, 9), rng.randint(0, 50), f"u{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "owner_id long, seq long, url string")
    got = {(r.owner_id, r.url): r.position for r in positions(df, ["seq", "url"], ["owner_id"], num_slices=7).collect()}
    want = {}
    for owner in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == owner), key=lambda r: (r[1], r[2]))
        want.update({(owner, r[2]): i + 1 for i, r in enumerate(ordered)})
    assert got == want


def test_global_positions(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k"))
    got = sorted((r.k, r.rank) for r in positions(df, ["k"], (), "rank", num_slices=5).collect())
    assert got == [(k, k + 1) for k in range(500)]
