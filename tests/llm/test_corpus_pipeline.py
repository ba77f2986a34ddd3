"""The stages one after another over rows made up for this test."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_acts_and_keeps_clean_documents(spark, table, work_dir):
    words = "the of and to in that is was for on with as by at from this have are not but".split()
    own = lambda n: " ".join(f"{words[(i * i + n * 7) % 20]} {words[(i * n + n) % 20]}{'aeiou'[i % 5]}" for i in range(60 + n))
    passage = own(99)
    texts = {
        0: own(1),
        1: own(2),
        2: own(1),
        3: f"{own(3)}\n{passage}",
        4: f"{own(4)}\n{passage}",
        5: f"{own(2)} more",
        6: "1234 %%% ???",
        7: None,
        8: "",
        9: "a short one",
    }
    rows = [(i, t, "en", "web" if i % 2 else None, len(t or "")) for i, t in texts.items()]
    table(rows, SCHEMA).write.parquet(f"{work_dir}/documents.parquet")
    docs, after = spark.read.parquet(f"{work_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, work_dir), "stage")
        assert docs.schema.names == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
        after[name] = {r.doc_id: r.text for r in docs.collect()}
    assert after["language id"] == {i: t for i, t in texts.items() if i not in (6, 7, 8)}
    assert after["line dedup"] == {**{i: texts[i] for i in (0, 1, 3, 5, 9)}, 4: own(4)}
    assert sorted(after["near dedup"]) == [0, 1, 3, 4, 9]
    packed = corpus_pipeline.run(spark, work_dir).collect()
    assert sorted(r.doc_id for r in packed) == [0, 1, 3, 4, 9] and min(r.tokens for r in packed) > 0


def test_one_row_of_repeated_documents_stays(spark, table):
    a, b, c = (" ".join(f"{w}{i}" for i in range(60)) for w in ("one", "two", "three"))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (None, f"{b} more"), (3, c), (3, b[:90]), (None, None)]
    docs = table([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)
    got = [(r.doc_id, r.text) for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()]
    assert len(got) == 5 and {(1, a), (3, c), (3, b[:90]), (None, None)} < set(got)
    assert set(got) & {(None, b), (None, f"{b} more")}


def test_documents_in_a_language_without_labels_are_dropped(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("length(text) > 100")
    untaught = docs.withColumn("lang", F.when(F.col("lang") != "fr", F.col("lang")))
    share = lambda df: corpus_pipeline.in_a_known_language(spark, df, "").count() / df.count()
    kept = corpus_pipeline.in_a_known_language(spark, untaught, "").groupBy(F.col("lang").isNull()).count().collect()
    of = {r[0]: r[1] for r in untaught.groupBy(F.col("lang").isNull()).count().collect()}
    kept = {r[0]: r[1] / of[r[0]] for r in kept}
    assert kept.get(True, 0) < 0.05 and kept[False] > 0.99 and share(docs) > 0.99


def test_short_documents_stay(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    short = docs.withColumn("text", F.substring("text", 1, 30)).where(r"text rlike '\\pL{3}'")
    assert corpus_pipeline.in_a_known_language(spark, docs.union(short), "").count() > 0.995 * (docs.count() + short.count())


def test_no_documents(spark, table, work_dir):
    table([], SCHEMA).write.parquet(f"{work_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, work_dir).collect() == []
