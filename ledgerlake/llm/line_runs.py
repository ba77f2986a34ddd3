"""Remove runs of lines that an earlier document, or an earlier place, already has.

The lines of all documents, in order of document id, form one long sequence of
line ids.  Its suffixes are ranked by prefix doubling: once the runs of 2^k
lines are ranked, a run of twice that length is ranked by the ranks of its two
halves.  Only runs that occur more than once are carried on, so the tables
shrink with every round.  The ranked runs then give, for every line, the
longest run from there on that also starts earlier (the common-prefix interval
that the line shares with an earlier one), found bit by bit from the longest
runs down.  Everything is joins and grouped minima over line numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import saved
from ledgerlake.tables import read_table


def _numbered_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each line with ``p``, its number over all documents.

    Lines of a document have numbers without gaps; after its last line one
    number is left out, so that no run reaches into the next document.
    """
    lines = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_key"),
        F.posexplode(F.array_append(F.split(text_col, "\n"), F.lit(None).cast("string"))).alias("line", "words"),
    )
    lines = saved(
        lines.select("id", "text_key", "line", F.unhex(F.md5("words")).alias("rank"), F.length("words").alias("chars")),
        "lines",
    )
    ordered = (
        lines.repartitionByRange("id", "text_key")
        .groupBy("id", "text_key", "line")
        .agg(F.first("rank").alias("rank"), F.first("chars").cast("long").alias("chars"))
        .sortWithinPartitions("id", "text_key", "line")
    )
    return saved(ordered.withColumn("p", F.monotonically_increasing_id()).where("rank is not null"), "numbered-lines")


def _ranked_runs(lines: DataFrame) -> list[DataFrame]:
    """For each k, the repeated runs of 2^k lines: start ``p``, ``rank``, earliest start ``first``, ``chars``."""
    # Written first, so that a line of very many documents can be split in the join.
    repeated = saved(lines.groupBy("rank").agg(F.min("p").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-lines")
    single = lines.select("p", "rank", "chars").join(repeated, "rank")
    levels = [saved(single.select("p", F.col("first").alias("rank"), "first", "chars"), "runs")]
    while not levels[-1].isEmpty():
        runs = levels[-1]
        second = runs.select((F.col("p") - 2 ** (len(levels) - 1)).alias("p"), F.col("rank").alias("tail"), F.col("chars").alias("more"))
        halves = saved(
            runs.join(second, "p").select("p", F.col("rank").alias("head"), "tail", (F.col("chars") + F.col("more")).alias("chars")),
            "halves",
        )
        ranks = (
            halves.groupBy("head", "tail")
            .agg(F.min("p").alias("first"), F.count("*").alias("n"))
            .where("n > 1")
            .repartitionByRange("head", "tail")
            .sortWithinPartitions("head", "tail")
            .select("head", "tail", "first", F.monotonically_increasing_id().alias("rank"))
        )
        levels.append(saved(halves.join(ranks, ["head", "tail"]).select("p", "rank", "first", "chars"), "runs"))
    return levels[:-1] or levels


def _longest_earlier_runs(levels: list[DataFrame]) -> DataFrame:
    """For each line that starts a run seen earlier: the longest such run's ``size``, ``first`` start and ``chars``.

    ``size`` grows by its binary digits.  Lines with equal runs of ``size``
    lines form a group, named by its earliest member; adding that member to
    the others is enough to find the earliest start of every longer run.
    """
    found = None
    for k in reversed(range(len(levels))):
        step = levels[k]
        entering = step.where("first < p").select("p", F.lit(2**k).cast("long").alias("size"), "first", "chars")
        if found is None:
            found = saved(entering, "earlier-runs")
            continue
        members = found.select("size", "first", "p").union(found.select("size", "first", F.col("first").alias("p")).distinct())
        tails = step.select(F.col("p").alias("next"), F.col("rank").alias("tail"), F.col("chars").alias("more"))
        following = saved(members.withColumn("next", F.col("p") + F.col("size")).join(tails, "next"), "following")
        starts = saved(following.groupBy("size", "first", "tail").agg(F.min("p").alias("start")), "starts")
        longer = following.join(starts, ["size", "first", "tail"]).where("start < p").select("p", "start", "more")
        grown = found.join(longer, "p", "left").select(
            "p",
            F.when(F.col("start").isNull(), F.col("size")).otherwise(F.col("size") + 2**k).alias("size"),
            F.coalesce("start", "first").alias("first"),
            (F.col("chars") + F.coalesce("more", F.lit(0))).alias("chars"),
        )
        found = saved(grown.union(entering.join(found, "p", "left_anti")), "earlier-runs")
    return found


def without_repeated_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 18
) -> DataFrame:
    """Delete every run of whole lines with ``min_chars`` characters or more that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same
    document; the first copy of a run stays.  The default length takes standing
    lines such as licences and leaves words that recur by chance.  Returns the rows and columns of
    ``docs`` with the shortened text, and ``lines_removed`` (which replaces a
    column of that name).  A text of which nothing is left becomes empty.

    Null texts stay null and empty ones empty.  Rows with equal id and text are
    one document and keep the same lines; a null id counts as the smallest.
    The lines of one document are handled in one task, as its text is.
    """
    lines = _numbered_lines(docs, id_col, text_col)
    runs = _longest_earlier_runs(_ranked_runs(lines))
    so_far = Window.partitionBy("id", "text_key").orderBy("p").rowsBetween(Window.unboundedPreceding, 0)
    reach = F.max(F.when(F.col("chars") >= min_chars, F.col("p") + F.col("size"))).over(so_far)
    cuts = (
        runs.join(lines.select("p", "id", "text_key", "line"), "p")
        .withColumn("reach", reach)
        .where("reach > p")
        .groupBy("id", "text_key")
        .agg(F.collect_list("line").alias("cut"))
    )

    others = [c for c in docs.columns if c not in (text_col, "lines_removed")]
    rows = docs.select(
        F.struct(F.lit(0).alias("_"), *others).alias("row"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_key"),
        F.split(text_col, "\n").alias("lines"),
    )
    same = rows["id"].eqNullSafe(cuts["id"]) & (rows["text_key"] == cuts["text_key"])
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cut")
    kept = F.when(F.col("cut").isNull(), F.col("lines")).otherwise(
        F.transform(left, lambda i: F.element_at("lines", i + 1))
    )
    text = F.array_join(kept, "\n").alias(text_col)
    return rows.join(cuts, same, "left").select(
        *[text if c == text_col else F.col(f"row.`{c}`") for c in docs.columns if c != "lines_removed"],
        F.coalesce(F.size("cut"), F.lit(0)).alias("lines_removed"),
    )


def documents_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of lines that an earlier document already has."""
    return without_repeated_runs(read_table(spark, data_dir, "documents"))
