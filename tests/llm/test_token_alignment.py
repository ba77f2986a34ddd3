"""Token groups and links against a plain loop over bytes and pairs."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import token_alignment
from ledgerlake.llm.token_alignment import aligned_tokens, default_pieces, document_alignment, linked_tokens, token_groups

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def byte_values():
    """The bytes behind the characters that a byte-level vocabulary file is written in."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def groups_by_hand(texts):
    """For each text, a list of groups, each with its A ids and B ids."""
    level = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    level.encode_special_tokens = True
    model, values = sentencepiece.SentencePieceProcessor(model_file=default_pieces()), byte_values()
    for text in texts:
        a = [(i, bytes(values[c] for c in level.id_to_token(i))) for i in level.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [
            (i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode())
            for i in (model.encode(text) if text else [])
        ]
        groups = []
        if text and all(b"".join(v for _, v in side) == f" {text}".encode() for side in (a, b)):
            group, reach = ([], []), [0, 0]
            while a or b:
                side = 0 if a and (reach[0] <= reach[1] or not b) else 1
                i, value = (a, b)[side].pop(0)
                group[side].append(i)
                reach[side] += len(value)
                if reach[0] == reach[1]:
                    groups.append(group)
                    group = ([], [])
        yield groups


def rows_by_hand(rows):
    groups = list(groups_by_hand([text for _, text in rows]))
    links = [Counter((a, b) for x, y in found for a in x for b in y) for found in groups]
    texts, most = Counter(link for found in links for link in found), defaultdict(int)
    for (a, _), n in texts.items():
        most[a] = max(most[a], n)
    for (key, _), found, mine in zip(rows, groups, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        yield (
            key,
            sum(len(a) for a, _ in found),
            sum(len(b) for _, b in found),
            len(found),
            mine.total(),
            sum(n for link, n in mine.items() if texts[link] == most[link[0]]),
            sum(n * texts[link] for link, n in mine.items()),
            hashlib.sha256(written.encode()).hexdigest() if found else "",
        )


def test_pointers_lead_to_the_last_token_of_a_group():
    rng = np.random.default_rng(3)
    for _ in range(300):
        a, b = (np.append(np.flatnonzero(rng.random(40) < rng.random()), 40) for _ in "ab")
        cuts = np.intersect1d(a, b)
        for found, ends in zip(token_groups(a, b), (a, b)):
            assert found.tolist() == np.searchsorted(cuts, ends).tolist()
    long = np.arange(1, 100_000)
    a_groups, b_groups = token_groups(np.append(2 * long, 200_001), np.append(2 * long + 1, 200_001))
    assert set(a_groups) | set(b_groups) == {0}


#: Made up for the test: odd spaces, marks, runs of one token, special tokens' names, and what a side can't spell.
TEXTS = [None, "", " ", "Hello world", "Hello  world\n\n", "<s> </s> <|endoftext|> <0x41>", "a▁b", "日本語のテキスト 🙂🙂", "=" * 700, "é ﬁ ① \x00 x", "\n" * 300]


def test_links_equal_a_plain_count(table, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE", 300)
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choices(["the ", "of", "ing", "ü", " ", "中", "1", "12", ".", "\n", "xq", "🙂"], k=rng.randint(1, 60))) for _ in range(80)]
    rows = [*enumerate(texts), (3, "Hello world"), (None, "Hello world")]
    docs = table([(*row, "old") for row in rows], "doc_id long, text string, texts string")
    links, found = linked_tokens(docs)
    key = lambda row: tuple((x is None, x or 0) for x in row[:1]) + tuple(row[1:])
    assert sorted((tuple(r) for r in found.select(*COLUMNS).collect()), key=key) == sorted(rows_by_hand(rows), key=key)
    assert links.groupBy("a_id").agg(F.max("texts").alias("m"), F.max(F.when(F.col("best"), F.col("texts"))).alias("b")).where("m != b").count() == 0


def test_stored_rows_hold_one_text(table, monkeypatch):
    """Thousands of rows are in memory at once, so none may hold the links of many texts."""
    stored, save = [], token_alignment.saved
    monkeypatch.setattr(token_alignment, "saved", lambda df, label: stored.append(save(df, label)) or stored[-1])
    most = []
    for n in (1, 60):
        stored.clear()
        linked_tokens(table([(i, "Hello world, this is one text.") for i in range(n)], "doc_id long, text string").coalesce(1))
        lists = [(df, f.name) for df in stored for f in df.schema if f.dataType.typeName() == "array"]
        most.append(max(df.agg(F.max(F.size(name))).first()[0] for df, name in lists))
    assert most[0] == most[1]


def test_groups_hold_all_tokens_in_order(table):
    rows = list(enumerate(TEXTS))
    found = {r.doc_id: r for r in aligned_tokens(table(rows, "doc_id long, text string")).collect()}
    for (key, _), groups in zip(rows, groups_by_hand(TEXTS), strict=True):
        row = found[key]
        assert row.a_ids == [i for a, _ in groups for i in a] and row.b_ids == [i for _, b in groups for i in b]
        assert [*zip(row.a_sizes, row.b_sizes)] == [(len(a), len(b)) for a, b in groups]


def test_no_texts(table):
    empty = table([], "doc_id long, text string")
    assert aligned_tokens(empty).collect() == [] and [t.collect() for t in linked_tokens(empty)] == [[], []]


def test_every_document_has_a_row(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    found = document_alignment(spark, odd).select(*COLUMNS).collect()
    assert sorted(map(tuple, found)) == sorted(rows_by_hand([tuple(r) for r in docs]))
