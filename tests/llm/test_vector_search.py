"""Vector searches against a comparison of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm.hamming_search import PartIndex, nearest_vectors
from ledgerlake.llm.threshold_search import best_products
from ledgerlake.llm.vectors import usable_vectors

SCHEMA = "vec_id long, embedding array<float>"


def clustered(n, seed=1, size=32):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(8, size))
    return (centers[rng.integers(0, 8, n)] + rng.normal(size=(n, size))).astype(np.float32)


def test_index_finds_every_code_within_the_radius():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 256, (3000, 6), dtype=np.uint8)
    index = PartIndex(codes)
    for radius in (0, 3, 5, 6, 13, 20, 48):
        code = rng.integers(0, 256, 6, dtype=np.uint8)
        assert index.within(code, radius).tolist() == np.flatnonzero(np.bitwise_count(codes ^ code).sum(axis=1) <= radius).tolist()


def test_recall_and_scores(table):
    vectors = clustered(3000)
    df = table([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA).withColumn("score", F.lit(1))
    got = {}
    for r in nearest_vectors(df, df.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score, r["rank"]))
    exact = vectors.astype(float)
    hits = 0
    for q, found in got.items():
        scores = exact @ exact[q]
        assert [r for *_, r in found] == list(range(1, 21)) and np.allclose([s for _, s, _ in found], scores[[i for i, *_ in found]])
        scores[q] = -np.inf
        hits += len({i for i, *_ in found} & set(np.argsort(-scores)[:20].tolist()))
    assert len(got) == 150 and hits / (20 * 150) >= 0.95


ODD = [
    (0, [1.0, 2.0]),
    (1, [1.0, 2.0]),
    (2, [0.0, 0.0]),
    (3, None),
    (4, [1.0, None]),
    (5, [float("nan"), 1.0]),
    (6, [float("inf"), 1.0]),
    (7, [1.0]),
    (8, [-3.0, 0.5]),
    (8, [-3.0, 0.5]),
    (None, [1.0, 1.0]),
    (9, []),
]


def test_odd_vectors(table):
    df = table(ODD, SCHEMA)
    assert sorted(r.id for r in usable_vectors(df, "vec_id", "embedding").collect()) == [0, 1, 2, 8]
    found = sorted(tuple(r) for r in nearest_vectors(df, df).collect())
    assert [r[:3] for r in found] == [(0, 1, 1), (0, 2, 8), (1, 1, 0), (1, 2, 8), (8, 1, 0), (8, 2, 1)]
    assert nearest_vectors(df.where("false"), df).collect() == [] == nearest_vectors(df, df.where("false")).collect()


def test_products_are_exact(table):
    vectors = np.floor(clustered(1500, 2, 33) * 20).astype(int)
    vectors[700:760] = vectors[700]
    rows = table([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    for k, parts in ((5, 2), (3, 4)):
        got = sorted(tuple(r) for r in best_products(rows, rows.where("id % 50 = 0"), k=k, parts=parts).collect())
        want = []
        for q in range(0, 1500, 50):
            scores = vectors @ vectors[q]
            order = [i for i in np.lexsort((np.arange(1500), -scores)).tolist() if i != q][:k]
            want += [(q, n, i, int(scores[i])) for n, i in enumerate(order, 1)]
        assert got == want


def test_negative_products_of_short_vectors(table):
    for size, parts in ((1, 2), (5, 4)):
        rows = table([(i, [i] * size) for i in range(1, 30)] + [(99, [-1] * size)], "id long, vector array<long>")
        got = sorted(tuple(r) for r in best_products(rows, rows.where("id = 99"), k=5, parts=parts).collect())
        assert got == [(99, n, n, -n * size) for n in range(1, 6)]


def test_products_of_few_or_large_vectors(table):
    rows = table([(1, [1 << 30, 1]), (2, [-(1 << 30), 5]), (50, [1, 1])], "id long, vector array<long>")
    got = sorted(tuple(r) for r in best_products(rows, rows.where("id > 1")).collect())
    assert got == [(2, 1, 50, 5 - (1 << 30)), (2, 2, 1, 5 - (1 << 60)), (50, 1, 1, (1 << 30) + 1), (50, 2, 2, 5 - (1 << 30))]
    assert best_products(rows.where("false"), rows.where("false")).collect() == []
