import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.llm.quality_ratio import document_quality, judged_texts, ngram_ratios, with_rule_counts

#: Made up for the test: repeats within and across lines, other kinds of space, long and empty texts.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one two three four",
    "a b c d e a b c d e",
    "a a a a a a a a",
    "x\n\nx\n x\nx\n\n",
    "w1 w2 w3 w4 w5 w6 w7 w2 w3 w4 w5 w6 w8\x0bw9\x0cw10\rw11",
    "no break is a letter here, é # $% &&& | <b>\n",
    "héllo wörld 🙂 " * 40,
    " ".join(str(i) for i in range(30_000)) + " 1 2 3 4 5",
]


def counts_by_hand(text):
    text = text or ""
    words = re.findall(r"[^ \t\n\x0b\f\r]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t\n\x0b\f\r]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_rule_counts_equal_a_plain_count(table):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice("ab \n") for _ in range(200)) for _ in range(60)]
    docs = table([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    for row in with_rule_counts(docs).collect():
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert found == counts_by_hand(texts[row.doc_id]), texts[row.doc_id]


def test_ratios_compare_the_shares_of_trusted_and_all_texts(table):
    docs = table([(True, "good"), (None, "bad"), (False, "bad"), (True, None)], "trusted boolean, text string")
    ratios = [r.ratio for r in ngram_ratios(docs, F.col("trusted"), buckets=1 << 12).collect()]
    # Each text has two n-grams: its word alone, and its word at the end of the text.
    size, other = 1 << 12, math.log((6 + (1 << 12)) / (2 + (1 << 12)))
    assert len(ratios) == size
    assert sorted(round(r - other, 9) for r in ratios) == sorted([round(math.log(1 / 3), 9)] * 2 + [0.0] * (size - 2))


def test_texts_unlike_the_trusted_ones_go(table):
    good = "the quick brown fox jumps over the lazy dog and runs far away "
    bad = "BUY ## NOW ## CHEAP ## PILLS ## CLICK ## HERE ## TODAY ## ONLY ## FREE "
    rows = [(i, f"{good}{i}", True) for i in range(20)] + [(i, f"{bad}{i}", False) for i in range(20, 26)] + [(90, "two words", True), (91, None, True)]
    docs = table(rows, "doc_id long, text string, kept boolean")
    judged = judged_texts(docs, ngram_ratios(docs, F.col("kept")), least_score=0.0).collect()
    assert {r.doc_id for r in judged if r.kept} == set(range(20))
    assert {r.doc_id for r in judged if r.base_failed} == {90, 91}
    empty = judged_texts(docs.limit(0), ngram_ratios(docs.limit(0), F.col("kept")))
    assert empty.count() == 0


def test_every_document_is_judged_without_python_or_a_shuffle_of_texts(spark, sf001):
    judged = document_quality(spark, sf001)
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    assert judged.columns == ["doc_id", "score", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert judged.count() == docs.count()
    shares = judged.where("not base_failed").join(labels, "doc_id", "left").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in shares.collect()}
    # Texts without a label were not learned from; about one in twelve of them is junk.
    assert kept[1] > 0.99 and kept[0] < 0.2 and 0.85 < kept[None] < 0.97
