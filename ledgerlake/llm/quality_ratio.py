"""Judge texts by counting rules and by how much their n-grams resemble trusted texts.

Words and runs of punctuation are hashed, alone and in pairs, into a fixed
number of buckets.  One multinomial over the buckets is learned from trusted
texts and one from the whole corpus.  A text's score is the mean logarithm of
the ratio of the two over all its n-grams, so long and short texts compare.

Everything is built-in SQL functions.  The corpus is read once to count and
once to judge, and neither pass shuffles texts: what moves is one row per
bucket and task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import saved
from ledgerlake.tables import read_table

#: Characters that part words.
SPACE = r"[ \t\n\x0B\f\r]+"

SYMBOLS = "#*$%&|<>"

#: Words in a window whose repetition counts.
WINDOW = 5

#: A text needs so many words, and at most this percentage of them in repeated windows.
FEWEST_WORDS = 10
MOST_REPEATED = 20

#: A text is kept from this score on.  Texts like the trusted ones lie near 0, a
#: little below it where few trusted texts are known; junk lies below -1.
LEAST_SCORE = -0.5

#: N-grams of ratio 0 that are added to each text, so that a few rare words don't condemn a short one.
NEUTRAL = 32

_RULE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, however often ``use`` names it.

    Merged projections would otherwise repeat it for every element of an array.
    """
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that the array holds twice or more."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get(words, i + j) for j in range(1, WINDOW)]),
    )

    def covered(ordered: Column) -> Column:
        same = lambda x, i: x["window"].eqNullSafe(F.get(ordered, i)["window"])
        places = F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])
        new_words = lambda at: F.transform(at, lambda x, i: F.least(F.get(at, i + 1) - x, F.lit(WINDOW)))
        return F.aggregate(_once(F.sort_array(places), new_words), F.lit(0), lambda total, n: total + n)

    in_order = lambda found: F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("window"), i.alias("at"))))
    # Only texts with a repeated window need sorting.
    return _once(
        windows,
        lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), _once(in_order(found), covered)).otherwise(0),
    )


def with_rule_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add what the counting rules look at, replacing columns of these names.

    ``n_words``; ``word_chars``, the characters in them; ``n_symbols``, the
    characters of ``SYMBOLS``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words inside a window of ``WINDOW`` words
    that occurs twice or more in the text, the first time included.  A null
    text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    counts = {
        "n_words": _once(words, lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated"))),
        "n_symbols": F.size(F.split(text, f"[{SYMBOLS}]")) - 1,
        "n_dup_lines": _once(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
    }
    kept = [c for c in docs.columns if c not in _RULE_COLUMNS]
    counted = docs.select(*kept, F.struct(*[c.alias(name) for name, c in counts.items()]).alias("_counts"))
    found = {"n_words": "n_words.n", "word_chars": "n_words.chars", "n_repeat_words": "n_words.repeated"}
    return counted.select(*kept, *[F.col(f"_counts.{found.get(c, c)}").cast("long").alias(c) for c in _RULE_COLUMNS])


def _ngrams(text: Column, buckets: int) -> Column:
    """The buckets of a text's words and runs of punctuation, alone and with the one that follows."""
    number = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")
    return _once(
        F.regexp_extract_all(text, F.lit(r"\p{Punct}+|[^\p{Punct}\s]+"), F.lit(0)),
        lambda tokens: F.concat(
            F.transform(tokens, lambda token: number(token)),
            F.transform(tokens, lambda token, i: number(token, F.coalesce(F.get(tokens, i + 1), F.lit("")))),
        ),
    )


def ngram_ratios(docs: DataFrame, trusted: Column, text_col: str = "text", buckets: int = 1 << 16) -> DataFrame:
    """For every bucket, how much more often trusted texts fall into it than all texts do.

    ``trusted`` says which rows of ``docs`` are trusted; null means no.  Returns
    ``bucket`` and ``ratio``, the logarithm of the ratio of its two shares, with
    each count raised by one so that none is 0.  All rows are counted.
    """
    spread = docs.select(F.coalesce(trusted, F.lit(False)).alias("trusted"), F.explode(_ngrams(F.col(text_col), buckets)).alias("bucket"))
    counts = saved(spread.groupBy("bucket").agg(F.count("*").alias("n"), F.count_if("trusted").alias("t")), "ngram-counts")
    total, total_trusted = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("t"), F.lit(0))).first()
    share = lambda n, of: F.log((F.coalesce(n, F.lit(0)) + 1) / F.lit(of + buckets))
    return (
        docs.sparkSession.range(buckets)
        .select(F.col("id").cast("int").alias("bucket"))
        .join(counts, "bucket", "left")
        .select("bucket", (share(F.col("t"), total_trusted) - share(F.col("n"), total)).alias("ratio"))
    )


def judged_texts(
    docs: DataFrame, ratios: DataFrame, text_col: str = "text", least_score: float = LEAST_SCORE, neutral: int = NEUTRAL
) -> DataFrame:
    """Judge every row by the counting rules and by ``ratios``, as ``ngram_ratios`` returns them.

    Adds the columns of ``with_rule_counts``, ``base_failed`` (too few words, or
    too many in repeated windows), ``score`` (the mean ratio of the text's
    n-grams and ``neutral`` more of ratio 0), and ``kept``: the rules hold and
    the score is ``least_score`` or more.  Columns of these names are replaced.
    A null or empty text has score 0 and fails for its number of words.

    ``ratios`` has a fixed number of rows, which every task gets as one array.
    """
    in_order = F.sort_array(F.collect_list(F.struct("bucket", "ratio")))
    table = saved(ratios, "ngram-ratios").agg(F.transform(in_order, lambda x: x["ratio"]).alias("ratios")).scalar()
    buckets = ratios.count()

    def mean(ngrams: Column) -> Column:
        total = F.aggregate(ngrams, F.lit(0.0), lambda so_far, bucket: so_far + F.get("_ratios", bucket))
        return total / (F.size(ngrams) + neutral)

    added = ("base_failed", "score", "kept")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = docs.drop(*added).withColumn("_ratios", table)
    scored = rows.withColumn("score", _once(_ngrams(F.coalesce(text_col, F.lit("")), buckets), mean)).drop("_ratios")
    return (
        with_rule_counts(scored, text_col)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
    )


def document_quality(spark: SparkSession, data_dir: str, most_trusted: int = 100_000) -> DataFrame:
    """Judge every document; labelled ones of good quality that aren't toxic are the trusted ones.

    About ``most_trusted`` labels at most are used, chosen by a hash of their
    id; so their ids can be sent to all tasks, and texts needn't be shuffled to
    find the trusted ones.
    """
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    good = read_table(spark, data_dir, "labels", "doc_id", "quality", "toxic").where("quality = 1 and toxic = 0")
    parts = 1 << 30
    share = parts * most_trusted // max(1, good.count())
    chosen = good.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < share).select("doc_id", F.lit(True).alias("trusted"))
    marked = docs.join(F.broadcast(chosen.distinct()), "doc_id", "left")
    return judged_texts(docs, ngram_ratios(marked, F.col("trusted"))).drop("text")
