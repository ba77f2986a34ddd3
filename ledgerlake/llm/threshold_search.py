"""Exact best inner products from lists of partial scores, in three phases with one cutoff.

Vectors are cut into parts.  For each part, rows have a list of partial scores
that only add up to whole scores across the lists.  First, every list gives
its best few; the whole scores of these give each query a score that its
result surely reaches.  A row that reaches it must have, in at least one
list, that cutoff divided by the number of lists.  So second, every list gives
all entries from there on; and third, their whole scores are worked out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import saved
from ledgerlake.llm.vectors import paired_blocks, usable_vectors
from ledgerlake.operators.ranking import top_n_per_group
from ledgerlake.tables import read_table

#: Whole numbers up to here stay exact in sums of products of doubles.
_EXACT = 1 << 22


def _partial_scores(stored: pd.DataFrame, asked: pd.DataFrame, k: int, parts: int) -> pd.DataFrame:
    """Entries of one list for a block of queries: the ``k`` best, or all that can matter beyond a cutoff."""
    found = []
    if len(stored) and len(asked):
        ids, queries = stored["id"].to_numpy(), asked["id"].to_numpy()
        rows, wanted = np.stack(stored["vector"]), np.stack(asked["vector"])
        if max(np.abs(rows).max(), np.abs(wanted).max()) < _EXACT:
            rows, wanted = rows.astype(float), wanted.astype(float)
        cutoffs = asked["cutoff"].to_numpy(float) if "cutoff" in asked else None
        for i in range(0, len(queries), 64):
            scores = wanted[i : i + 64] @ rows.T
            own = queries[i : i + 64, None] == ids
            if cutoffs is None:
                scores[own] = -(1 << 62)
                best = np.argpartition(-scores, min(k, len(ids) - 1), axis=1)[:, :k]
                query, row = np.repeat(np.arange(len(scores)), best.shape[1]), best.ravel()
                query, row = query[~own[query, row]], row[~own[query, row]]
            else:
                limit = np.where(np.isnan(cutoffs), -np.inf, cutoffs)[i : i + 64, None]
                query, row = np.nonzero((scores * parts >= limit) & ~own)
            found.append(pd.DataFrame({"query_id": queries[i + query], "id": ids[row]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": []})


def best_products(rows: DataFrame, queries: DataFrame, k: int = 5, parts: int = 2) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query, itself excluded, exactly.

    Both inputs have unique ``id`` (long) and ``vector`` (array of long, all of
    one length).  Returns ``query_id, rank, vec_id, score``; ties go to the
    smaller id, and a query has fewer rows if there are no more.
    """
    table, asked = saved(rows.select("id", "vector"), "vectors"), saved(queries.select("id", "vector"), "queries")
    n_rows, n_queries = table.count(), asked.count()
    first = table.select(F.size("vector")).head()
    length = first[0] if first else 0
    width = max(1, -(-length // parts))
    # Short vectors fill fewer lists than asked for, and the cutoff is divided by those.
    parts = max(1, -(-length // width))

    def lists(df: DataFrame) -> DataFrame:
        part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
        cut = df.withColumn("part", part).withColumn("vector", F.slice("vector", F.col("part") * width + 1, F.lit(width)))
        return cut.where(F.size("vector") > 0)

    def entries(asked: DataFrame) -> DataFrame:
        stored, block = paired_blocks(lists(table), lists(asked), n_rows, n_queries)
        keys = ["part", "row_block", "query_block"]
        found = stored.groupBy(*keys).cogroup(block.groupBy(*keys))
        pairs = found.applyInPandas(lambda a, b: _partial_scores(a, b, k, parts), "query_id long, id long")
        product = F.aggregate(F.zip_with("vector", "query", lambda x, y: x * y), F.lit(0).cast("long"), lambda a, b: a + b)
        whole = (
            pairs.distinct()
            .join(table, "id")
            .join(asked.select(F.col("id").alias("query_id"), F.col("vector").alias("query")), "query_id")
            .select("query_id", F.col("id").alias("vec_id"), product.alias("score"))
        )
        return top_n_per_group(whole, ["query_id"], [F.desc("score"), "vec_id"], k, method="row_number")

    reached = entries(asked).groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    cutoffs = reached.select(F.col("query_id").alias("id"), F.when(F.col("n") == k, F.col("least")).alias("cutoff"))
    return entries(saved(asked.join(cutoffs, "id"), "cutoffs")).select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest integer products for every fiftieth embedding, with components in steps of 1/256."""
    rows = usable_vectors(read_table(spark, data_dir, "embeddings", "vec_id", "embedding"), "vec_id", "embedding")
    whole = rows.select("id", F.transform("vector", lambda x: F.floor(x * 256)).alias("vector"))
    return best_products(whole, whole.where("id % 50 = 0"))
