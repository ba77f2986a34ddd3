"""Groups of nearly equal documents: MinHash bands, checked links, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.shingles import mix, shingle_sets
from ledgerlake.llm.tables import saved
from ledgerlake.tables import read_table

#: Shingles hashed at once, so that the table of hash values stays small for any text.
_BLOCK = 2048


def _minima(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The least value of each hash function (multiply, add, keep the high bits) over a set."""
    values = shingles >> np.uint64(32)
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(values), _BLOCK):
        np.minimum(least, (values[i : i + _BLOCK, None] * factors + offsets).min(axis=0), out=least)
    return least >> np.uint64(32)


def _sketches(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """Per row: set size, a 128-bit digest of the set, one key a band, and a byte of each minimum."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.Generator(np.random.PCG64(5))
        factors = rng.integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        offsets = rng.integers(0, 1 << 63, bands * rows, dtype=np.uint64)
        for batch in batches:
            sizes, digests, keys, bytes_ = [], [], [], []
            for shingles in shingle_sets(batch["text"], width):
                sizes.append(len(shingles))
                if not len(shingles):
                    digests.append(None)
                    keys.append(None)
                    bytes_.append(None)
                    continue
                minima = _minima(shingles, factors, offsets)
                key = np.arange(bands, dtype=np.uint64)
                for row in minima.reshape(bands, rows).T:
                    key = mix(key * np.uint64(31) + row)
                digests.append(np.array([shingles.sum(), mix(shingles).sum()], np.uint64).tobytes())
                keys.append(key.view(np.int64))
                bytes_.append(minima.astype(np.uint8).view(np.int8))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array(bytes_, pa.list_(pa.int8())),
                ],
                names=["id", "n", "digest", "keys", "signature"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(
        sketch, f"id {kind}, n bigint, digest binary, keys array<bigint>, signature array<tinyint>"
    )


def _with_sets(docs: DataFrame, width: int) -> DataFrame:
    """Replace the text by its whole set of shingle hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch["text"], width)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["signature"], pa.array(found, pa.list_(pa.int64()))], names=["id", "signature", "shingles"]
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sets, f"id {kind}, signature array<tinyint>, shingles array<bigint>")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose signatures are near and whose whole sets reach the similarity.

    The share of equal signature bytes strays from the true similarity by
    about 0.03, so asking for 0.15 less loses no link.  Only the pairs that are
    left then fetch their sets.
    """
    side = lambda name, column: sets.select(F.col("id").alias(name), F.col(column).alias(f"{name}_{column}"))
    equal = F.expr("size(filter(zip_with(a_signature, b_signature, (x, y) -> x = y), same -> same))")
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - F.col("shared")
    near = (
        pairs.join(side("a", "signature"), "a")
        .join(side("b", "signature"), "b")
        .where(equal >= (similarity - 0.15) * F.size("a_signature"))
        .select("a", "b")
    )
    return (
        near.join(side("a", "shingles"), "a")
        .join(side("b", "shingles"), "b")
        .withColumn("shared", shared)
        .where(F.col("shared") * 100 >= union * round(100 * similarity))
        .select("a", "b")
    )


def _across(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of members of different components that can still reach the similarity.

    An exact prefix filter.  With all sets sorted alike, rarest shingle first,
    two similar sets share a shingle among the first few of each, and the
    smaller of them needs fewer.  Wide-spread passages sort last, so texts that
    only have such a passage in common never meet.  For every shingle the
    component with most members stands on one side of the join only, so a
    large group isn't compared with itself.
    """
    words = members.join(sets, "id").select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("s"))
    spread = saved(words.groupBy("s").agg(F.count("*").alias("texts")), "shingle-counts")
    place = F.row_number().over(Window.partitionBy("id").orderBy("texts", "s"))
    needed = F.ceil(F.col("n") * similarity)
    needed_of_smaller = F.ceil(F.col("n") * (2 * similarity / (1 + similarity)) - 1e-6)
    prefixes = saved(
        words.join(spread, "s")
        .withColumn("place", place)
        .where((F.col("place") <= F.col("n") - needed + 1) & (F.col("texts") > 1))
        .withColumn("short", F.col("place") <= F.col("n") - needed_of_smaller + 1)
        .drop("texts"),
        "prefixes",
    )
    groups = prefixes.groupBy("s", "component").agg(F.count("*").alias("members"))
    largest = saved(
        groups.groupBy("s")
        .agg(F.max_by("component", F.struct("members", "component")).alias("largest"), F.count("*").alias("groups"))
        .where("groups > 1")
        .drop("groups"),
        "largest-groups",
    )
    shared = prefixes.join(largest, "s")
    x = shared.where("component != largest").alias("x")
    y = shared.alias("y")
    smaller_first = (F.col("x.n") <= F.col("y.n")) & F.col("x.short")
    larger_first = (F.col("x.n") >= F.col("y.n")) & F.col("y.short")
    least, most = F.least("x.n", "y.n"), F.greatest("x.n", "y.n")
    reachable = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) + 1
    return (
        x.join(y, F.col("x.s") == F.col("y.s"))
        .where(
            (F.col("x.component") != F.col("y.component"))
            & (smaller_first | larger_first)
            & (least >= most * similarity - 1e-6)
            & (reachable >= (least + most) * (similarity / (1 + similarity)) - 1e-6)
        )
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = 0.75,
    width: int = 5,
    bands: int = 40,
    rows: int = 5,
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``similarity`` or more.

    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of the
    set), ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (whether it is that smallest one).

    Texts with equal sets form a class that is represented by its smallest id.
    Representatives that agree in a whole band of universal hash minima share
    a bucket.  Each is checked against the smallest one of its bucket, first by
    signature, then on the full sets.  Buckets that still hold several
    components go through an exact filter (``_across``), so no link within a
    bucket is lost, however full it is.  At a similarity of exactly 0.75 a pair
    misses all 40 bands with a probability of 2e-5; above 0.8 of 1e-7.

    A null or empty text has no shingles and is linked with nothing; rows
    with a null id neither.  Rows that repeat an id are one document with the
    links of all of them.
    """
    rows_in = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = saved(_sketches(rows_in, width, bands, rows), "sketches")
    with_words = sketches.where("n > 0 and id is not null")

    # Grouped tables are written before rows are joined to them, so that a hot key can be split.
    classes = saved(with_words.groupBy("n", "digest").agg(F.min("id").alias("first")), "classes")
    copies = saved(
        with_words.select("id", "n", "digest").join(classes, ["n", "digest"]).select(F.col("first").alias("a"), F.col("id").alias("b")),
        "copies",
    )
    firsts = copies.select(F.col("a").alias("id")).where("a = b").distinct()
    keyed = with_words.select("id", F.explode("keys").alias("key")).join(firsts, "id", "left_semi")
    full = keyed.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    buckets = saved(keyed.join(saved(full.drop("last"), "leaders"), "key"), "buckets")

    signatures = with_words.select("id", "signature").join(buckets.select("id").distinct(), "id", "left_semi")
    sets = saved(_with_sets(rows_in.join(signatures, "id"), width), "sets")
    led = buckets.where("id > leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = saved(_confirmed(led, sets, similarity), "links")

    found = connected_components(links).withColumnRenamed("node", "id")
    placed = buckets.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    ends = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = saved(ends.where("low < high").select("key"), "mixed-buckets")
    open_members = saved(placed.join(mixed, "key", "left_semi").select("id", "component").distinct(), "open-members")
    more = _confirmed(_across(open_members, sets, similarity), sets, similarity)

    groups = connected_components(copies.where("a < b").union(links).union(more))
    component = F.coalesce("component", "id")
    return (
        sketches.select("id", "n")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").alias("doc_id"),
            F.col("n").alias("n_shingles"),
            component.alias("component_id"),
            F.col("id").eqNullSafe(component).alias("kept"),
        )
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which one of the group to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents", "doc_id", "text"))
