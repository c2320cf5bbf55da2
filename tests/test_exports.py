"""CSV export readers against pandas, which defines how the exports are read."""

import csv
import io
import os

import pandas as pd
import pytest


def _pandas_rows(body, skip_to_header=False):
    text = body
    if skip_to_header:
        lines = body.splitlines(keepends=True)
        start = next(i for i, line in enumerate(lines) if line.startswith("First Name,Last Name,URL"))
        text = "".join(lines[start:])
    df = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=True)
    return [tuple(None if pd.isna(v) else v for v in row) for row in df.itertuples(index=False, name=None)]


def test_candidate_csv_round_trip(spark, data_root, scratch):
    from inboxsweep.plans import inbox
    data_dir = os.path.join(data_root, "sf0.01")
    out = os.path.join(scratch, "candidates")
    found = inbox.removal_candidates(spark, data_dir, out_dir=out)
    back = []
    for owner in sorted(os.listdir(out)):
        if not owner.startswith("owner_id="):
            continue
        parts = sorted(f for f in os.listdir(os.path.join(out, owner)) if f.endswith(".csv"))
        rows = []
        for part in parts:
            df = pd.read_csv(os.path.join(out, owner, part), dtype=str, keep_default_na=False)
            assert list(df.columns) == ["from name", "from count", "URL"]
            rows += [(int(owner.split("=")[1]), n, int(c), u) for n, c, u in df.itertuples(index=False, name=None)]
        counts = [r[2] for r in rows]
        assert counts == sorted(counts, reverse=True)
        back += rows
    assert sorted(back) == sorted(tuple(r) for r in found.collect())
