"""Match the tokens of two tokenizers by the bytes that they cover.

Two encodings of a text cut it at different places.  Where both cut, a group of
tokens ends: its tokens of either side stand for the same bytes.  To find the
groups, each token points to the one that reaches farthest right among those
that it overlaps.  Following pointers by doubling them, for all tokens of many
texts at once, leads every token to the last one of its group.

Which ids of one vocabulary stand for which of the other shows in how many
texts link them.  These counts are taken over all texts, but texts are encoded
only once and their links never travel one by one: every slice of texts lists
its different links, asks for their counts, and adds them up by itself.  Spark
reads, writes and sends rows by the thousand, so a row holds one text's links.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import saved
from ledgerlake.llm.token_counts import SPLIT_PATTERN, default_vocabulary
from ledgerlake.tables import read_table

#: Characters of texts that are matched together; a longer text is matched alone.
SLICE = 2_000_000

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def default_pieces() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of both sides, counted from 0, given where each token ends.

    Both sides cover the same bytes.  Of two tokens that end together, B's is the last.
    """
    own = len(a_ends) + np.arange(len(b_ends))
    over_b = np.searchsorted(a_ends, b_ends)
    farthest = np.concatenate([own[np.searchsorted(b_ends, a_ends)], np.where(a_ends[over_b] > b_ends, over_b, own)])
    while True:
        further = farthest[farthest]
        if np.array_equal(further, farthest):
            break
        farthest = further
    is_last = np.zeros(len(farthest), bool)
    is_last[farthest] = True
    groups = (np.cumsum(is_last) - 1)[farthest]
    return groups[: len(a_ends)], groups[len(a_ends) :]


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


class TokenPair:
    """Two tokenizers: a byte-level one (A) from its rank file, and a piece model (B)."""

    def __init__(self, ranks: str, pieces: str) -> None:
        with open(ranks, "rb") as lines:
            values = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        self._encoder = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={v: k for k, v in values.items()}, special_tokens={}
        )
        self._model = model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a_bytes = pa.array([values.get(i, b"") for i in range(max(values) + 1)], pa.binary())
        self.b_bytes = pa.array([self._piece_bytes(model, i) for i in range(model.get_piece_size())], pa.binary())
        # Every id as text, followed by the sign that stands behind it in the middle or at the end of a side.
        ids = [(len(self.a_bytes), ","), (len(self.a_bytes), "|"), (len(self.b_bytes), ","), (len(self.b_bytes), ";")]
        self._signed = pa.array([f"{i}{sign}" for n, sign in ids for i in range(n)], pa.string())

    @staticmethod
    def _piece_bytes(model: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
        if model.is_control(i) or model.is_unknown(i):
            return b""
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text on both sides; none where either side's bytes aren't those of the text."""
        spaced = [f" {text}" if text else "" for text in texts]
        a = [self._encoder.encode_to_numpy(text, disallowed_special=()).astype(np.int64) for text in spaced]
        b = [np.array(ids, np.int64) for ids in self._model.encode([text or "" for text in texts], num_threads=1)]
        wrong = [self._spelled(ids, values, spaced) for ids, values in ((a, self.a_bytes), (b, self.b_bytes))]
        for i in np.flatnonzero(np.logical_or(*wrong)):
            a[i] = b[i] = np.zeros(0, np.int64)
        return a, b

    @staticmethod
    def _spelled(ids: list[np.ndarray], values: pa.Array, texts: list[str]) -> list[bool]:
        """For each text, whether its tokens spell something else."""
        joined = values.take(pa.array(np.concatenate(ids)))
        ends = np.frombuffer(joined.buffers()[1], np.int32)[: len(joined) + 1][_starts([len(i) for i in ids])]
        data = memoryview(joined.buffers()[2]).cast("B")
        return [data[begin:end] != text.encode() for begin, end, text in zip(ends, ends[1:], texts)]

    def sizes(self, values: pa.Array, ids: np.ndarray) -> np.ndarray:
        return np.diff(np.frombuffer(values.buffers()[1], np.int32)[: len(values) + 1])[ids]

    def written(self, a: np.ndarray, b: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray) -> pa.Array:
        """Ids in order of their groups, A's before B's, as ``a1,a2|b1;a3|b2,b3;``, one entry an id."""
        found, n = np.empty(len(a) + len(b), np.int64), len(self.a_bytes)
        b_before, a_through = _starts(np.bincount(b_groups)), np.cumsum(np.bincount(a_groups))
        last = lambda groups: np.append(groups[1:] != groups[:-1], True)[: len(groups)]
        found[np.arange(len(a)) + b_before[a_groups]] = a + n * last(a_groups)
        found[np.arange(len(b)) + a_through[b_groups]] = 2 * n + b + len(self.b_bytes) * last(b_groups)
        return self._signed.take(pa.array(found))


@lru_cache(maxsize=1)
def _pair(ranks: str, pieces: str) -> TokenPair:
    return TokenPair(ranks, pieces)


def _links(group_text: np.ndarray, a: np.ndarray, b: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray, n_a: int, n_b: int):
    """Different (text, A id, B id) that share a group, as text, A id * n_b + B id, and how often.

    Ids that a group repeats are first counted, so that long runs of one token stay small.
    """
    a_keys, a_times = np.unique(a_groups * n_a + a, return_counts=True)
    b_keys, b_times = np.unique(b_groups * n_b + b, return_counts=True)
    partners = np.bincount(b_keys // n_b, minlength=len(group_text))
    repeats, firsts = partners[a_keys // n_a], _starts(partners)[a_keys // n_a]
    left = np.repeat(np.arange(len(a_keys)), repeats)
    right = np.arange(len(left)) + np.repeat(firsts - _starts(repeats)[:-1], repeats)
    keys = (group_text[a_keys[left] // n_a] * n_a + a_keys[left] % n_a) * n_b + b_keys[right] % n_b
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], (a_times[left] * b_times[right])[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[new] // (n_a * n_b), keys[new] % (n_a * n_b), np.add.reduceat(times, new) if len(new) else times


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in pieces of at most ``SLICE`` characters, or one row."""
    for batch in batches:
        begin = total = 0
        for i, size in enumerate(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_pylist()):
            if total + size > SLICE and i > begin:
                yield batch.slice(begin, i - begin)
                begin, total = i, 0
            total += size
        yield batch.slice(begin)


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(_starts(sizes), pa.int32()), pa.array(values, kind))


def _aligned(pair: TokenPair, texts: list[str | None]):
    """Tokens of each text on both sides, then ids and groups of all of them, and the text of each group."""
    a, b = pair.encode(texts)
    a_sizes, b_sizes = (np.array([len(ids) for ids in side], np.int64) for side in (a, b))
    a, b = np.concatenate(a), np.concatenate(b)
    ends = [np.cumsum(pair.sizes(values, ids), dtype=np.int64) for values, ids in ((pair.a_bytes, a), (pair.b_bytes, b))]
    a_groups, b_groups = token_groups(*ends)
    group_text = np.repeat(np.arange(len(texts)), a_sizes)[np.flatnonzero(np.diff(a_groups, prepend=-1))]
    return a_sizes, b_sizes, a, b, a_groups, b_groups, group_text


def aligned_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None, pieces: str | None = None
) -> DataFrame:
    """The ids of every text on both sides, and how many of them each group holds.

    Returns ``doc_id, a_ids, b_ids, a_sizes, b_sizes``: group i has the next
    ``a_sizes[i]`` of ``a_ids`` and the next ``b_sizes[i]`` of ``b_ids``.  Texts
    are encoded with a space in front, as piece models do, and special tokens'
    names are plain text.  Null and empty texts, and those that a side can't
    spell exactly, have no tokens.
    """
    ranks, pieces = ranks or default_vocabulary(), pieces or default_pieces()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            if rows.num_rows:
                a_sizes, b_sizes, a, b, a_groups, b_groups, group_text = _aligned(_pair(ranks, pieces), rows["text"].to_pylist())
                groups = np.bincount(group_text, minlength=rows.num_rows)
                columns = [(a, a_sizes), (b, b_sizes), (np.bincount(a_groups), groups), (np.bincount(b_groups), groups)]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], *[_lists(*c, pa.int32()) for c in columns]], names=["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"]
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        align, f"doc_id {kind}, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
    )


def _linked_texts(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """One row for each text, with the places of its different links in the list of its slice, and how often it has them.

    The first text of a slice brings that list, and in how many texts of the slice each link is.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for number, rows in enumerate(_slices(batches), number):
            if not rows.num_rows:
                continue
            pair, n = _pair(ranks, pieces), rows.num_rows
            a_sizes, b_sizes, a, b, a_groups, b_groups, group_text = _aligned(pair, rows["text"].to_pylist())
            written = pair.written(a, b, a_groups, b_groups)
            ends = np.frombuffer(written.buffers()[1], np.int32)[: len(written) + 1][_starts(a_sizes + b_sizes)]
            data = memoryview(written.buffers()[2])
            digests = [hashlib.sha256(data[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]
            text, link, times = _links(group_text, a, b, a_groups, b_groups, len(pair.a_bytes), len(pair.b_bytes))
            links, place, texts = np.unique(link, return_inverse=True, return_counts=True)
            counts = [a_sizes, b_sizes, np.bincount(group_text, minlength=n), np.bincount(text, times, n).astype(np.int64)]
            sizes, first = np.bincount(text, minlength=n), np.where(np.arange(n) == 0, len(links), 0)
            lists = [(place, sizes, pa.int32()), (times, sizes, pa.int32()), (links, first, pa.int64()), (texts, first, pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, number)), rows["doc_id"], *map(pa.array, counts), pa.array(digests, pa.string()), *[_lists(*x) for x in lists]],
                names=["slice", "doc_id", *_COUNTS, "groups_sha256", "places", "times", "links", "counts"],
            )

    counts = ", ".join(f"{c} bigint" for c in _COUNTS)
    lists = "places array<int>, times array<int>, links array<bigint>, counts array<int>"
    return docs.mapInArrow(link, f"slice bigint, doc_id {kind}, {counts}, groups_sha256 string, {lists}")


def _add_up(texts: pa.Table, told: pa.Table) -> pa.Table:
    """For each text of a slice, its links that are the best of their A id, and the sum of all links' counts."""
    told = told.sort_by("links")
    places, times = (texts[c].combine_chunks() for c in ("places", "times"))
    edges, place, time = _starts(pc.list_value_length(places).to_numpy()), places.flatten().to_numpy(), times.flatten().to_numpy()
    for name, column in (("n_best", "best"), ("count_sum", "texts")):
        values = told[column].to_numpy().astype(np.int64)
        texts = texts.append_column(name, pa.array(np.diff(_starts(time * values[place])[edges])))
    return texts.drop_columns(["slice", "places", "times"])


def linked_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None, pieces: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Which ids of two vocabularies stand for each other, and how well each text follows that.

    Every A token of a group is linked with every B token of it.  The first
    table has ``a_id, b_id, texts`` (how many texts link the two ids) and
    ``best`` (no other B id is linked with this A id in more texts).

    The second has a row for each row of ``docs``: ``doc_id``; ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links``; ``groups_sha256``, a fingerprint of all ids by
    group (``a1,a2|b1;a3|b2,b3``); ``n_best``, how many of the links are best
    ones; and ``count_sum``, the sum of ``texts`` over the links.

    Texts are encoded as ``aligned_tokens`` does.  Texts without tokens have
    zeros and an empty fingerprint.  Repeated rows count as texts of their own.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ranks, pieces = ranks or default_vocabulary(), pieces or default_pieces()
    linked = saved(_linked_texts(named, ranks, pieces), "token-texts")
    n_b = len(_pair(ranks, pieces).b_bytes)

    asked = linked.select("slice", F.inline(F.arrays_zip("links", "counts")))
    texts = asked.groupBy("links").agg(F.sum("counts").alias("texts")).withColumn("a_id", F.expr(f"links div {n_b}"))
    texts = saved(texts, "token-links")
    most = texts.groupBy("a_id").agg(F.max("texts").alias("most"))
    links = saved(texts.join(most, "a_id").select("links", "a_id", "texts", (F.col("texts") == F.col("most")).alias("best")), "token-links")

    told = asked.join(links, "links").select(F.col("slice").alias("asker"), "links", "texts", "best")
    texts = linked.drop("links", "counts")
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in texts.drop("slice", "places", "times").schema]
    sums = ", ".join([*kept, "n_best bigint", "count_sum bigint"])
    each = texts.groupBy("slice").cogroup(told.groupBy("asker")).applyInArrow(_add_up, sums)
    return links.select("a_id", (F.col("links") % n_b).alias("b_id"), "texts", "best"), each


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two default tokenizers' tokens of every whole document match."""
    return linked_tokens(read_table(spark, data_dir, "documents", "doc_id", "text"))[1]
