"""Language filters: exact set membership, held-out accuracy, odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm.language_id import LanguageFilter, document_languages, learn_languages, with_language

KNOWN = [("the cat and the dog went to the other house", "en"), ("der Hund und die Katze gingen in das andere Haus", "de")]


def test_filters_return_every_language_that_holds_an_ngram():
    rng = np.random.default_rng(1)
    grams = rng.choice(1 << 32, 3000, replace=False).astype(np.uint32)
    filters = LanguageFilter(["a", "b", "c"], np.zeros(1 << 14, np.uint8))
    filters.add(0, grams[:1000])
    filters.add(2, grams[500:2000])
    found = filters.containing(grams)
    assert (found[:1000] & 1).all() and (found[500:2000] & 4).all() and not (found & 2).any()
    rates = filters.false_rates()
    assert abs((found[2000:] & 1).mean() - rates[0]) < 0.02 and abs((found[2000:] >> 2 & 1).mean() - rates[2]) < 0.03


def test_odd_texts(table):
    filters = learn_languages(table([*KNOWN * 3, (None, "fr"), ("les chats", None)], "text string, lang string"))
    assert filters.languages == ["de", "en"]
    texts = [None, "", "12 % !\n€", "é", "THE OTHER CAT", "das andere haus", "the " * 50_000, "a"]
    df = table([(i, t, "fr") for i, t in enumerate([*texts, "the dog"])], "doc_id long, text string, score string")
    out = with_language(df, filters)
    assert out.columns == ["doc_id", "text", "lang_pred", "score"]
    got = {r.doc_id: (r.lang_pred, r.score) for r in out.collect()}
    assert [got[i] for i in range(3)] == [("und", 0.0)] * 3
    assert got[3][0] in ("de", "en") and got[7][0] in ("de", "en")
    assert [got[i][0] for i in (4, 5, 6, 8)] == ["en", "de", "en", "en"] and all(0 <= s <= 1 for _, s in got.values())


def test_copies_teach_no_more_than_one_text(table):
    other = ("a quick zebra jumps", "en")
    learned = [
        learn_languages(table(rows, "text string, lang string"), texts_per_language=5, least_rate=0.01)
        for rows in ([*KNOWN, other], [*KNOWN * 500, other])
    ]
    assert learned[0].languages == learned[1].languages == ["de", "en"]
    assert (learned[0].cells == learned[1].cells).all()


def test_nothing_to_learn_and_no_rows(table):
    none = learn_languages(table([], "text string, lang string"))
    df = table([("text",)], "text string")
    assert [tuple(r) for r in with_language(df, none).collect()] == [("text", "und", 0.0)]
    assert with_language(df.where("false"), learn_languages(table(KNOWN, "text string, lang string"))).collect() == []


def test_held_out_accuracy(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    right = document_languages(spark, base).join(labels, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
