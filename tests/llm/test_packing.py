"""Bucket edges against all ways to cut; batches within the token budget."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np

from ledgerlake.llm.packing import bucket_edges, token_batches


def padding(lengths, edges):
    total, begin = 0, 0
    for edge in edges:
        total += sum(max(lengths[begin : edge + 1]) - x for x in lengths[begin : edge + 1])
        begin = edge + 1
    return total


def test_edges_pad_least():
    rng = random.Random(2)
    for n in (1, 2, 5, 9):
        for buckets in (1, 2, 3, 12):
            lengths = sorted(rng.sample(range(60), n))
            one = np.ones(n, int)
            edges = bucket_edges(np.array(lengths), one, np.array(lengths), buckets)
            cuts = [c for k in range(min(buckets, n)) for c in combinations(range(n - 1), k)]
            assert edges[-1] == n - 1 and len(edges) <= buckets and edges == sorted(set(edges))
            assert padding(lengths, edges) == min(padding(lengths, [*c, n - 1]) for c in cuts)


def test_batches_keep_the_budget(table):
    rng = random.Random(5)
    rows = [(i, rng.choice([0, 3, 3, rng.randint(1, 90), rng.randint(300, 2000)]), "x") for i in range(500)]
    rows += [(None, 12, "x"), (4, None, "x"), (1000, 50_000, "x"), (9, 9, "x"), (9, 9, "x")]
    out = token_batches(table(rows, "doc_id long, tokens int, batch string"), "doc_id", "tokens", token_budget=4000, buckets=5)
    got = out.collect()
    assert sorted(((r.doc_id, r.tokens) for r in got), key=str) == sorted((r[:2] for r in rows), key=str)
    batches = defaultdict(list)
    for r in got:
        assert (r.tokens or 0) <= r.padded_length
        batches[r.batch].append(r)
    assert sorted(batches) == list(range(len(batches))) and len({r.bucket for r in got}) == 5
    for batch in batches.values():
        assert sorted(r.slot for r in batch) == list(range(len(batch))) and len({r.bucket for r in batch}) == 1
        assert len(batch) == 1 or len(batch) * batch[0].padded_length <= 4000 or not batch[0].padded_length


def test_padding_is_the_least_of_all(table):
    """Against a plain search over every place where a bucket may end, with lengths up to 50,000."""
    rng = random.Random(8)
    lengths = [rng.choice([rng.randint(0, 300), rng.randint(300, 3000), 50_000 - i % 7]) for i in range(150)]
    out = token_batches(table([(n,) for n in lengths], "n long"), "n", "n", buckets=4).collect()
    ordered = sorted(lengths)
    least = {0: 0}
    for _ in range(4):
        least = {
            end: min(cost + ordered[end - 1] * (end - begin) - sum(ordered[begin:end]) for begin, cost in least.items() if begin < end)
            for end in range(1, len(ordered) + 1)
        } | {0: 0}
    assert sum(r.padded_length - r.n for r in out) == least[len(ordered)]


def test_wide_histograms_are_split_as_by_all_pairs():
    rng = np.random.default_rng(4)
    for n in (2, 3, 16, 17, 100, 257):
        longest, rows = np.sort(rng.choice(5000, n, replace=False)), rng.integers(1, 50, n)
        before, tokens = np.append(0, np.cumsum(rows)), np.append(0, np.cumsum(rows * longest))
        cost = longest[None, :] * (before[1:] - before[:-1, None]) - (tokens[1:] - tokens[:-1, None]).astype(float)
        cost[np.tril_indices(n, -1)] = np.inf
        least = cost[0]
        for _ in range(5):
            least = np.minimum(least, (np.append(np.inf, least[:-1])[:, None] + cost).min(axis=0))
        edges = bucket_edges(longest, rows, rows * longest, 6)
        assert least[-1] == sum(cost[a, b] for a, b in zip([0, *[e + 1 for e in edges]], edges))


def test_no_rows(table):
    assert token_batches(table([], "doc_id long, tokens long"), "doc_id", "tokens").collect() == []
