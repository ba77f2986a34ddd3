"""From raw documents to training batches, in stages that are each written and read again.

The stages drop documents without a recognisable language, delete runs of
lines that earlier documents already have, keep one document of each group of
near duplicates, and put what is left into batches of similar length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.language_id import learn_languages, with_language
from ledgerlake.llm.line_runs import without_repeated_runs
from ledgerlake.llm.near_duplicates import near_duplicate_groups
from ledgerlake.llm.packing import token_batches
from ledgerlake.llm.tables import saved
from ledgerlake.llm.token_counts import token_count
from ledgerlake.tables import read_table

#: A text with a smaller share of n-grams of any known language is taken for none.
#: Languages that share an alphabet have about 0.2 in common.
LEAST_LANGUAGE_SHARE = 0.35

#: By chance, a text of n n-grams may fall short of that by this number over the root of n.
CHANCE = 2.2


def in_a_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled documents teach."""
    judged = with_language(docs, learn_languages(docs))
    ngrams = F.octet_length(F.regexp_replace("text", r"\PL+", " "))
    known = F.col("score") + CHANCE / F.sqrt(F.greatest(ngrams, F.lit(1))) >= LEAST_LANGUAGE_SHARE
    return judged.where((F.col("lang_pred") != "und") & known).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing else are dropped."""
    cut = without_repeated_runs(docs).where("lines_removed = 0 or text != ''")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows with equal id and text are one document, of which one row stays.  Rows
    without an id get one made from their text, above 2^62, so that copies with
    an id are preferred to them.
    """
    made = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    named = docs.withColumn("key", F.coalesce("doc_id", made))
    others = near_duplicate_groups(named, "key").where("not kept").select(F.col("doc_id").alias("key")).distinct()
    return named.join(others, "key", "left_anti").withColumn("digest", F.md5("text")).dropDuplicates(["key", "digest"]).select(docs.columns)


def in_training_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The batch of each document and its place there."""
    return token_batches(docs.select("doc_id", "source", token_count("text").alias("tokens")), "doc_id", "tokens")


STAGES = [
    ("language id", in_a_known_language),
    ("line dedup", without_repeated_passages),
    ("near dedup", without_near_duplicates),
    ("packing", in_training_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``data_dir``; returns what the last one makes."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
