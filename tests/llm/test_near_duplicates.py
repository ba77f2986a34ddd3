"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.near_duplicates import near_duplicate_groups


def shingles(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows if i is not None}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if None not in (i, j) and a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return sorted(((i, len(s), None if i is None else find(i)) for i, s in sets), key=str)


def got(df):
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in rows), key=str)


def made_up_texts():
    """Random texts for this test: chains of edited copies, a passage that many share, odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = [word() for _ in range(40)]
    texts = [" ".join([*passage, *(word() for _ in range(rng.randint(5, 40)))]) for _ in range(60)]
    for _ in range(12):
        words = [word() for _ in range(rng.randint(20, 90))]
        for _ in range(8):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = word()
    texts += [None, "", " \t\n", "one", "ONE", "one two", "One\x0btwo ", "Éa b c d e", "éa b c d e", "x " * 30_000, "x " * 40_000]
    rng.shuffle(texts)
    return texts


def test_groups_equal_a_comparison_of_all_pairs(table):
    rows = [*enumerate(made_up_texts(), 100), (None, "one two"), (100, "one")]
    df = near_duplicate_groups(table(rows, "doc_id long, text string").withColumn("n", F.lit("another column")))
    assert got(df) == expected(rows)


def test_full_buckets_lose_no_link(table):
    """With one short band nearly all texts meet in few buckets; links inside them must survive."""
    rng = random.Random(1)
    passage = [f"p{i}" for i in range(60)]
    rows = []
    for i in range(80):
        own = [f"w{i % 40}.{k}" for k in range(30)]
        own[i // 40 * 7] = "edited"
        rows.append((i, " ".join([*passage, *own])))
    rng.shuffle(rows)
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(table(rows, "doc_id long, text string"), bands=60, rows=1).collect()}
    assert found == {i: c for i, _, c in expected(rows)}


def test_no_rows(table):
    assert near_duplicate_groups(table([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain_a_star_and_odd_edges(table):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    edges = table([*chain, *star, (200, 7), (5, 5), (None, 1), (1, None)], "a long, b long")
    assert dict(connected_components(edges).collect()) == {
        **{i: 100 for i in range(100, 161)},
        **{i: 7 for i in [7, *range(200, 260)]},
    }
