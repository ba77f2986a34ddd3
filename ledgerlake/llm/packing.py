"""Batches of texts of similar length, with as little padding as a number of buckets allows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import saved
from ledgerlake.llm.token_counts import token_count
from ledgerlake.operators.ranking import with_positions
from ledgerlake.tables import read_table


def _last_buckets(before: np.ndarray, padding: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For every last cell: the least padding with one bucket more, and the first cell of that bucket.

    ``before`` is the least padding of the cells in front of each cell.  The
    first cell never moves back as the last one moves on.  So the middle cell
    is solved first and bounds the search of those on either side, and so on:
    each halving looks at every cell about once.
    """
    n = len(before)
    begin, least = np.zeros(n, np.int64), np.empty(n)
    step = 1 << (n.bit_length() - 1)
    while step:
        ends = np.arange(step - 1, n, 2 * step)
        low = np.where(ends >= step, begin[ends - step], 0)
        high = np.where(ends + step < n, np.minimum(begin[np.minimum(ends + step, n - 1)], ends), ends)
        widths = high - low + 1
        starts = np.cumsum(widths) - widths
        tried = np.arange(widths.sum()) + np.repeat(low - starts, widths)
        totals = before[tried] + padding(tried, np.repeat(ends, widths))
        least[ends] = np.minimum.reduceat(totals, starts)
        best = np.flatnonzero(totals == np.repeat(least[ends], widths))
        begin[ends] = tried[best[np.searchsorted(best, starts)]]
        step //= 2
    return least, begin


def bucket_edges(longest: np.ndarray, rows: np.ndarray, tokens: np.ndarray, buckets: int) -> list[int]:
    """Split a histogram into at most ``buckets`` ranges of cells so that padding is least.

    ``longest``, ``rows`` and ``tokens`` are each cell's greatest length, row
    count and sum of lengths, shortest cell first.  Rows of a bucket are padded
    to its greatest length.  Returns the last cell of each bucket.
    """
    n = len(longest)
    rows_before, tokens_before = np.append(0, np.cumsum(rows, dtype=float)), np.append(0, np.cumsum(tokens, dtype=float))

    def padding(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return longest[last] * (rows_before[last + 1] - rows_before[first]) - (tokens_before[last + 1] - tokens_before[first])

    least, choices = padding(np.zeros(n, np.int64), np.arange(n)), []
    for _ in range(min(buckets, n) - 1):
        totals, begin = _last_buckets(np.append(np.inf, least[:-1]), padding)
        choices.append(np.where(totals < least, begin, -1))
        least = np.minimum(totals, least)
    edges, end = [], n - 1
    for choice in reversed(choices):
        if choice[end] > 0:
            edges.append(int(end))
            end = choice[end] - 1
    return sorted([*edges, int(end)])


def token_batches(
    rows: DataFrame, key: str, length: str, token_budget: int = 65_536, buckets: int = 16, seed: int = 0
) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch`` and ``slot`` to rows with a token count.

    Dynamic programming over the lengths of all rows picks the bucket edges
    that pad least.  In a bucket, rows are shuffled by a seeded hash of ``key``
    and cut into batches whose padded size stays within ``token_budget``; a
    row longer than the budget is a batch by itself.  ``batch`` numbers all
    batches without gaps and ``slot`` the rows in a batch, both from 0.

    Edges may fall after any length.  The driver gets the number of rows of each
    different length, which is never more numbers than the longest text has
    tokens.  A null length counts as 0.  Null keys and repeated rows are placed
    like others, and columns with the added names are replaced.
    """
    added = ("bucket", "padded_length", "batch", "slot")
    size = F.coalesce(F.col(length), F.lit(0)).cast("long")
    packed = saved(
        rows.select(
            F.struct(F.lit(0).alias("_"), *[c for c in rows.columns if c not in added]).alias("row"),
            size.alias("size"),
            F.xxhash64(F.lit(seed), key).alias("shuffled"),
            F.xxhash64(*rows.columns).alias("rest"),
            F.monotonically_increasing_id().alias("copy"),
        ),
        "lengths",
    )
    histogram = packed.groupBy("size").agg(F.count("*").alias("rows")).toArrow().sort_by("size")
    lengths, counts = (histogram[c].to_numpy() for c in ("size", "rows"))
    edges = bucket_edges(lengths, counts, lengths * counts, buckets) if len(lengths) else []
    table, first_row, first_batch, begin = [], 0, 0, 0
    for bucket, edge in enumerate(edges):
        padded, held = int(lengths[edge]), int(counts[begin : edge + 1].sum())
        per_batch = max(1, token_budget // max(1, padded))
        table.append((bucket, padded, per_batch, first_row, first_batch))
        first_row, first_batch, begin = first_row + held, first_batch - held // -per_batch, edge + 1
    plan = rows.sparkSession.createDataFrame(
        table, "bucket int, padded_length long, per_batch long, first_row long, first_batch long"
    )
    shorter = F.filter(F.lit([row[1] for row in table]).cast("array<bigint>"), lambda padded: padded < F.col("size"))
    bucketed = packed.withColumn("bucket", F.size(shorter)).join(F.broadcast(plan), "bucket")
    placed = with_positions(bucketed, ["bucket", "shuffled", "rest", "copy"], "place")
    place = F.col("place") - 1 - F.col("first_row")
    return placed.select(
        *[F.col(f"row.`{c}`") for c in rows.columns if c not in added],
        "bucket",
        "padded_length",
        (F.col("first_batch") + F.floor(place / F.col("per_batch"))).alias("batch"),
        (place % F.col("per_batch")).alias("slot"),
    )


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training batch of every document, by its number of tokens."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return token_batches(docs.select("doc_id", token_count("text").alias("tokens")), "doc_id", "tokens")
