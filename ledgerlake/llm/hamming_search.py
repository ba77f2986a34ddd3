"""Approximate nearest vectors by binary codes whose parts are indexed one by one."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import saved
from ledgerlake.llm.vectors import paired_blocks, usable_vectors
from ledgerlake.operators.ranking import top_n_per_group
from ledgerlake.tables import read_table

_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass
class BinaryCodes:
    """Learned rotations that turn vectors into bits, and the radius that holds the nearest."""

    longest: float
    center: np.ndarray
    rotations: np.ndarray
    radius: int = 0

    def encode(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Codes as rows of bytes.

        Stored vectors get one more component that makes all equally long; the
        angle to a query, which has 0 there, then orders them by inner product.
        """
        norms = np.linalg.norm(vectors, axis=1)
        if queries:
            vectors, extra = vectors * (self.longest / norms)[:, None], np.zeros(len(vectors))
        else:
            extra = np.sqrt(np.maximum(0, self.longest**2 - norms**2))
        return np.packbits((np.column_stack([vectors, extra]) - self.center) @ self.rotations > 0, axis=1)


def learn_codes(sample: np.ndarray, longest: float, k: int, bits: int = 128, steps: int = 30) -> BinaryCodes:
    """Learn rotations on a sample so that bits lose little of the vectors, then measure the radius.

    Each rotation is improved in turns: round the rotated sample to signs, then
    turn it towards these signs.  The radius holds 99 % of the ``k`` nearest
    of 500 sampled queries within the sample.  In the whole table, which is
    denser, the nearest are closer still.
    """
    rng = np.random.default_rng(0)
    full = np.column_stack([sample, np.sqrt(np.maximum(0, longest**2 - np.linalg.norm(sample, axis=1) ** 2))])
    center = full.mean(axis=0)
    rotations = []
    for _ in range(-(-bits // full.shape[1])):
        turn = np.linalg.qr(rng.normal(size=(full.shape[1], full.shape[1])))[0]
        for _ in range(steps):
            u, _, v = np.linalg.svd((full - center).T @ np.sign((full - center) @ turn))
            turn = u @ v
        rotations.append(turn)
    codes = BinaryCodes(longest, center, np.hstack(rotations)[:, :bits])
    stored, asked = codes.encode(sample), codes.encode(sample[:500], queries=True)
    distances = []
    for i, code in enumerate(asked):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        nearest = np.argsort(-scores)[: min(k, len(sample) - 1)]
        distances.append(np.bitwise_count(stored[nearest] ^ code).sum(axis=1))
    found = np.concatenate(distances) if distances else np.zeros(0)
    codes.radius = int(np.quantile(found, 0.99)) if len(found) else bits
    return codes


class PartIndex:
    """Codes of a block, listed by the value of each of their bytes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.listed = [np.argsort(part, kind="stable") for part in codes.T]
        self.sizes = [np.bincount(part, minlength=256) for part in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in ``radius`` bits or fewer.

        If every part differed by more than its share of the radius, the sum
        would exceed the radius; so it is enough to look up, part by part, the
        values within that share.
        """
        share, more = divmod(radius, len(code))
        found = np.zeros(len(self.codes), bool)
        for part, value in enumerate(code):
            near = _APART[value] <= (share if part <= more else share - 1)
            found[self.listed[part][np.repeat(near, self.sizes[part])]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def nearest_vectors(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = 10_000,
) -> DataFrame:
    """The ``k`` rows with the largest inner product that were found for each query, itself excluded.

    The codes are learned from the ``sample_rows`` vectors with the smallest
    hash; every vector is indexed.  Blocks of the index are searched for
    every code within the learned radius, which is widened until ``k`` rows of
    the block are found or none is left, and these are ranked by the inner
    product of the original vectors.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id.
    Besides what ``usable_vectors`` leaves out, zero vectors take no part.
    """
    nonzero = F.exists("vector", lambda x: x != 0)
    table = saved(usable_vectors(rows, id_col, vector_col).where(nonzero), "vectors")
    asked = saved(usable_vectors(queries, id_col, vector_col).where(nonzero), "queries")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n_rows, longest = table.agg(F.count("*"), F.max(norm)).first()
    sample = table.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").collect()
    schema = "query_id long, vec_id long, score double"
    if not sample or asked.isEmpty():
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = learn_codes(np.array([r.vector for r in sample]), longest, k)

    def search(stored: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(stored) and len(block):
            ids, vectors = stored["id"].to_numpy(), np.stack(stored["vector"])
            index = PartIndex(codes.encode(vectors))
            wanted = np.stack(block["vector"])
            for query, vector, code in zip(block["id"], wanted, codes.encode(wanted, queries=True), strict=True):
                radius = codes.radius
                near = index.within(code, radius)
                while (ids[near] != query).sum() < k and len(near) < len(ids):
                    radius += 4
                    near = index.within(code, radius)
                near = near[ids[near] != query]
                scores = (vectors[near] * vector).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    stored, block = paired_blocks(table, asked, n_rows, asked.count())
    found = (
        stored.groupBy("row_block", "query_block")
        .cogroup(block.groupBy("row_block", "query_block"))
        .applyInPandas(search, schema)
    )
    best = top_n_per_group(found, ["query_id"], [F.desc("score"), "vec_id"], k, method="row_number")
    return best.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    rows = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest_vectors(rows, rows.where("vec_id % 20 = 0"))
