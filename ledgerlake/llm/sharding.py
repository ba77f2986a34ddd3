"""Deal rows into shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import saved
from ledgerlake.operators.ranking import with_positions
from ledgerlake.tables import read_table


def mixed_shards(rows: DataFrame, stratum: str, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard).

    The rows of each stratum are shuffled by a seeded hash of ``key`` and get
    their rank divided by the stratum's size.  Sorted by that fraction, the
    strata interleave in proportion, so equal cuts of the order hold each
    stratum within one or two rows of its share.  Shard sizes differ by one row
    at most.

    Both sorts are spread by range, so a stratum with most of the rows is no
    single task.  Pass ids and sizes, not texts: the rows are sorted twice.
    A null stratum is one of its own, null keys and repeated rows are dealt
    like others, and columns named ``shard`` or ``slot`` are replaced.
    """
    packed = saved(
        rows.select(
            F.struct(F.lit(0).alias("_"), *[c for c in rows.columns if c not in ("shard", "slot")]).alias("row"),
            F.xxhash64(F.lit(0), stratum).alias("stratum"),
            F.xxhash64(F.lit(seed), key).alias("shuffled"),
            F.xxhash64(*rows.columns).alias("rest"),
        ),
        "shard-rows",
    )
    ranked = with_positions(packed, ["stratum", "shuffled", "rest"], "rank")
    strata = ranked.groupBy("stratum").agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    share = (F.col("rank") - F.col("first") + 0.5) / F.col("size")
    shared = ranked.join(strata, "stratum").select("row", "stratum", "shuffled", "rest", share.alias("share"))
    dealt = with_positions(shared, ["share", "stratum", "shuffled", "rest"], "place")
    total = max(1, packed.count())
    shard = F.expr(f"(place - 1) * {shards} div {total}")
    begin = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return dealt.withColumn("shard", shard).select(
        *[F.col(f"row.`{c}`") for c in rows.columns if c not in ("shard", "slot")],
        F.col("shard").cast("int").alias("shard"),
        (F.col("place") - 1 - begin).alias("slot"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and place in it, each shard with the corpus's mixture of sources.

    ``size`` is the text's UTF-8 length plus eight bytes for its length field.
    """
    docs = read_table(spark, data_dir, "documents", "doc_id", "source", "text").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    return mixed_shards(docs, "source", "doc_id", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
