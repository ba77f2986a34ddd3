"""Token counts of whole texts and of the sections inside them."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.tables import read_table

#: How the vocabulary's texts were split before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """The rank file of a byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file, and the byte length of each of its tokens."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def token_count(text: Column | str, vocabulary: str | None = None) -> Column:
    """The number of tokens of a text; 0 for null and empty ones."""
    path = vocabulary or default_vocabulary()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = _encoder(path)[0].encode_ordinary
        return pd.Series([len(encode(t)) if t else 0 for t in texts], dtype="int64")

    return count(text)


def _tokens_between(ends: np.ndarray, begin: np.ndarray, end: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each byte range [begin, end), when token i ends at byte ``ends[i]``."""
    if rule == "share":
        edges = np.append(0, ends)
        return np.interp(end, edges, np.arange(len(edges))) - np.interp(begin, edges, np.arange(len(edges)))
    marks = ends - 1 if rule == "last" else np.append(0, ends[:-1]) if len(ends) else ends
    return (np.searchsorted(marks, end) - np.searchsorted(marks, begin)).astype(float)


def section_token_counts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sections_col: str | None = None,
    rule: str = "first",
    vocabulary: str | None = None,
) -> DataFrame:
    """Count the tokens of every section of every text, encoding each text once and whole.

    ``sections_col`` names an array of structs ``(name, begin, end)`` with
    character offsets, the end excluded; without it, the sections are the
    lines, each with its line break.  Encoding the sections one by one would
    give other tokens near their edges, so tokens are matched to the sections
    by their place in the text.  ``rule`` says who gets a token that lies
    across an edge: the section with its ``first`` byte, the one with its
    ``last``, or each its ``share`` of the token's bytes.  The counts of
    sections that cover a text add up to the text's tokens.

    Returns ``doc_id, section, name, begin, end, tokens``; ``section`` counts
    from 0.  Null texts have no sections; an empty text has one empty line.
    Offsets beyond the text stop at its end; null ones count as 0.
    """
    if rule not in ("first", "last", "share"):
        raise ValueError(f"unknown rule for tokens across an edge: {rule}")
    path = vocabulary or default_vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes = _encoder(path)
        for batch in batches:
            rows, numbers, begins, ends, tokens, names = [], [], [], [], [], []
            given = batch["sections"].to_pylist() if sections_col else None
            for row, text in enumerate(batch["text"].to_pylist()):
                if text is None or (given and given[row] is None):
                    continue
                data = np.frombuffer(text.encode(), np.uint8)
                at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
                if given:
                    begin, end = (
                        np.clip(np.array([s[k] or 0 for s in given[row]], np.int64), 0, len(text)) for k in ("begin", "end")
                    )
                    names += [s["name"] for s in given[row]]
                else:
                    breaks = np.flatnonzero(data[at[:-1]] == 10) + 1
                    begin, end = np.append(0, breaks), np.append(breaks, len(text))
                token_ends = np.cumsum(sizes[np.array(encoder.encode_ordinary(text), np.int64)])
                tokens.append(_tokens_between(token_ends, at[begin], at[end], rule))
                rows.append(np.full(len(begin), row))
                numbers.append(np.arange(len(begin)))
                begins.append(begin)
                ends.append(end)
            if rows:
                joined = [np.concatenate(x) for x in (numbers, begins, ends, tokens)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(np.concatenate(rows))),
                        pa.array(joined[0], pa.int32()),
                        pa.array(names, pa.string()) if given else pa.nulls(len(joined[0]), pa.string()),
                        pa.array(joined[1], pa.int32()),
                        pa.array(joined[2], pa.int32()),
                        pa.array(joined[3], pa.float64()),
                    ],
                    names=["doc_id", "section", "name", "begin", "end", "tokens"],
                )

    columns = [F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")]
    if sections_col:
        columns.append(F.col(sections_col).alias("sections"))
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(*columns).mapInArrow(
        count, f"doc_id {kind}, section int, name string, begin int, end int, tokens double"
    )


def document_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, as the document is encoded for training."""
    counts = section_token_counts(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return counts.select("doc_id", F.col("section").alias("line"), "begin", "end", F.col("tokens").cast("long").alias("tokens"))
