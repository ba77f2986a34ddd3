"""Section token counts against the plain tokens of the whole text."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.token_counts import _encoder, default_vocabulary, section_token_counts, token_count

TEXTS = [
    (1, "A first line.\nÉtés d'été\n\n  indented 中文字 😀😀\nend"),
    (2, ""),
    (3, None),
    (4, "\n\n\n"),
    (5, "word " * 20_000 + "\nlast"),
    (5, "A first line."),
    (None, "no id"),
]


def by_bytes(text):
    """Begin and end of each token in bytes, by decoding them one by one."""
    encoder = _encoder(default_vocabulary())[0]
    at, spans = 0, []
    for token in encoder.encode_ordinary(text):
        size = len(encoder.decode_single_token_bytes(token))
        spans.append((at, at + size))
        at += size
    return spans


@pytest.mark.parametrize("rule", ["first", "last", "share"])
def test_lines(table, rule):
    got = section_token_counts(table(TEXTS, "doc_id long, text string").withColumn("tokens", F.lit(1)), rule=rule).collect()
    want = []
    for i, text in TEXTS:
        if text is not None:
            at, spans = 0, by_bytes(text)
            for n, line in enumerate(text.splitlines(keepends=True) + [""] * (not text or text.endswith("\n"))):
                end = at + len(line.encode())
                weight = {
                    "first": lambda a, b, at=at, end=end: at <= a < end,
                    "last": lambda a, b, at=at, end=end: at < b <= end,
                    "share": lambda a, b, at=at, end=end: max(0, min(b, end) - max(a, at)) / (b - a),
                }[rule]
                want.append((i, n, round(sum(weight(a, b) for a, b in spans), 6)))
                at = end
    assert sorted(((r.doc_id, r.section, round(r.tokens, 6)) for r in got), key=str) == sorted(want, key=str)


def test_given_sections_and_totals(table):
    text = "title\nThe body, été."
    rows = [(1, text, [("title", 0, 6), ("body", 6, 99), ("accent", 16, 17), (None, None, 2)]), (2, text, None), (3, None, [("x", 0, 1)])]
    df = table(rows, "doc_id long, text string, parts array<struct<name:string,begin:int,end:int>>")
    got = {r.name: r.tokens for r in section_token_counts(df, sections_col="parts").collect()}
    total = df.where("doc_id = 1").select(token_count("text")).first()[0]
    assert set(got) == {"title", "body", "accent", None} and got["title"] + got["body"] == total


def test_no_rows(table):
    df = table([], "doc_id long, text string")
    assert section_token_counts(df).collect() == [] and df.select(token_count("text")).collect() == []
