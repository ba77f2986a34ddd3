"""Distributed frames and neighbours against plain per-group computations."""

import random

from ledgerlake.operators.ranking import moving_sum_count, with_neighbours
from pyspark.sql import functions as F


def _rows(seed=3):
    rnd = random.Random(seed)
    rows = []
    # A made-up series: group "hot" holds most rows; NULL values and a NULL group included.
    for i in range(400):
        rows.append(("hot", i, None if i % 11 == 0 else rnd.randint(-50, 50)))
    for g in ("a", "b", None):
        for i in range(rnd.randint(1, 9)):
            rows.append((g, i, None if i == 2 else rnd.randint(0, 9)))
    return rows


def _expected_frames(rows, n):
    out = {}
    groups = {}
    for g, t, v in rows:
        groups.setdefault(g, []).append((t, v))
    for g, items in groups.items():
        items.sort()
        for i, (t, v) in enumerate(items):
            frame = [x for _, x in items[max(0, i - n + 1): i + 1] if x is not None]
            out[(g, t)] = (sum(frame) if frame else None, len(frame))
    return out


def test_moving_sum_count_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, t int, v int").repartition(5)
    got = moving_sum_count(df, ["g"], [F.col("t").asc()], F.col("v"), 7, "s", "n").collect()
    assert len(got) == len(rows)
    assert {(r.g, r.t): (r.s, r.n) for r in got} == _expected_frames(rows, 7)


def test_previous_value_stays_within_the_group(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "g string, t int, v int")
    got = {(r.g, r.t): r.prev_v for r in with_neighbours(df, ["g"], [F.col("t").asc()], ["v"], want_next=False).collect()}
    expected = {}
    for (g, t), _ in _expected_frames(rows, 1).items():
        earlier = sorted(tt for gg, tt, _ in rows if gg == g and tt < t)
        expected[(g, t)] = next(v for gg, tt, v in rows if gg == g and tt == earlier[-1]) if earlier else None
    assert got == expected
