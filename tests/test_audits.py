"""The latest write before a moment, against a search through all writes."""

import random

from inboxsweep.operators.outcomes import status_before


def test_status_before_over_slices(spark):
    rng = random.Random(3)
    writes = [(1, rng.choice("aab"), seq, f"s{seq}") for seq in rng.sample(range(60), 40)]
    moments = [(run, 1, url, rng.randrange(-2, 62)) for run in range(25) for url in "abc"]
    got = status_before(spark.createDataFrame(writes, "owner_id long, url string, seq long, status string"),
                        spark.createDataFrame(moments, "run_id long, owner_id long, url string, seq long"), slice_size=7)
    found = {(r.run_id, r.url): r.found and r.found.status for r in got.collect()}
    assert found == {(run, url): max(((w[2], w[3]) for w in writes if w[1] == url and w[2] < seq), default=(0, None))[1]
                     for run, _, url, seq in moments}
