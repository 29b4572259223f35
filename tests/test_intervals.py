"""Interval merging: the parallel scan against a plain per-key sweep."""

import random
from datetime import date, timedelta

import pytest

from savings_engine.operators.intervals import merge_intervals


def ordered(rows):
    return sorted(rows, key=lambda t: (t[0] is None, t[0] or "", t[1:]))


def sweep(rows):
    """Episodes by sorting each key's intervals and merging in one pass."""
    out = []
    by_key = {}
    for key, s, e in rows:
        by_key.setdefault(key, []).append((s, e))
    for key, spans in by_key.items():
        spans.sort()
        cur_s, cur_e, n = None, None, 0
        for s, e in spans:
            if cur_e is not None and s <= cur_e + timedelta(days=1):
                cur_e, n = max(cur_e, e), n + 1
            else:
                if cur_s is not None:
                    out.append((key, cur_s, cur_e, n))
                cur_s, cur_e, n = s, e, 1
        out.append((key, cur_s, cur_e, n))
    return ordered(out)


@pytest.mark.parametrize("blocks", [1, 3, 17])
def test_hot_key_spread_over_blocks(spark, blocks):
    # Made-up intervals: one key holds most rows, with gaps, touches, nesting and repeats.
    rng = random.Random(blocks)
    base = date(2026, 1, 1)
    rows = []
    for i in range(400):
        s = base + timedelta(days=rng.randrange(0, 300))
        rows.append(("hot", s, s + timedelta(days=rng.randrange(0, 4))))
    rows += [("hot", base, base)] * 5
    rows += [("cold", base + timedelta(days=10), base + timedelta(days=12)),
             ("cold", base + timedelta(days=13), base + timedelta(days=13)),
             ("cold", base + timedelta(days=15), base + timedelta(days=20)),
             (None, base, base + timedelta(days=1))]
    df = spark.createDataFrame(rows, "k string, s date, e date")
    got = ordered(
        (r.k, r.episode_start, r.episode_end, r.rows)
        for r in merge_intervals(df, ["k"], "s", "e", num_blocks=blocks).collect()
    )
    assert got == sweep(rows)
