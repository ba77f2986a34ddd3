"""Tell the language of a text by n-gram filters that hold all languages at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import chunks, utf8_column
from ledgerlake.tables import read_table

UNKNOWN = "und"

#: Odd factors of the filter's hash functions (multiply, keep the high bits).
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def _letters(texts: pa.Array) -> pa.Array:
    """Lower-cased texts with one space for all that is no letter, and spaces around."""
    found = pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string())), r"[^\pL]+", " ")
    edge, end = pa.scalar(" ", pa.large_string()), pa.scalar("  ", pa.large_string())
    return pc.binary_join_element_wise(edge, found, end, pa.scalar("", pa.large_string()))


def _grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges with their four-byte runs and where each row's runs begin (one more than rows)."""
    for start in range(0, len(texts), 500):
        data, offsets = utf8_column(_letters(texts.slice(start, 500)))
        for row, end in chunks(offsets, 1 << 20):
            part = data[offsets[row] : offsets[end]].astype(np.uint32)
            grams = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
            yield start + row, start + end, grams, offsets[row : end + 1] - offsets[row]


@dataclass
class LanguageFilter:
    """Bloom filters of all languages in one table: bit l of a cell belongs to language l."""

    languages: list[str]
    cells: np.ndarray

    def _places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        shift = np.uint32(33 - len(self.cells).bit_length())
        return (grams * factor >> shift for factor in _FACTORS)

    def add(self, language: int, grams: np.ndarray) -> None:
        for place in self._places(grams):
            self.cells[place] |= self.cells.dtype.type(1 << language)

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram the set of languages that hold it, as bits."""
        first, *others = self._places(grams)
        found = self.cells[first]
        for place in others:
            found &= self.cells[place]
        return found

    def false_rates(self) -> np.ndarray:
        """For each language, how often its filter takes an n-gram that it doesn't hold."""
        return np.array([((self.cells >> l & 1).mean()) ** len(_FACTORS) for l in range(len(self.languages))])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that the language holds."""
        rates, out = self.false_rates(), []
        for row, end, grams, begins in _grams(texts):
            found = self.containing(grams)
            size = np.maximum(1, np.diff(begins) - 3)
            hits = np.empty((end - row, len(self.languages)))
            for l in range(len(self.languages)):
                total = np.append(0, np.cumsum(found >> l & 1, dtype=np.int64))
                hits[:, l] = total[np.minimum(begins[1:] - 3, len(grams))] - total[np.minimum(begins[:-1], len(grams))]
            out.append((hits / size[:, None] - rates) / (1 - rates))
        return np.clip(np.concatenate(out), 0, 1) if out else np.zeros((0, len(self.languages)))


def learn_languages(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 3000,
    least_rate: float = 3e-5,
    cells: int = 1 << 19,
) -> LanguageFilter:
    """Learn which n-grams each language has from texts with a known language.

    Of every language about ``texts_per_language`` different texts are read, or
    all if it has fewer; a hash of the text chooses them, and copies count once.  A language holds an n-gram that makes up ``least_rate`` of its
    n-grams or more; so it holds 1 / ``least_rate`` at most, which bounds what
    reaches the driver.  Rows with a null text or language teach nothing.  Up
    to 64 languages fit in a cell; more raise an error.
    """
    texts = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null"
    )
    different = texts.select("lang", F.xxhash64("text").alias("key")).distinct()
    sizes = different.groupBy("lang").agg(F.count("*").alias("n")).limit(65).collect()
    if len(sizes) > 64:
        raise ValueError("more than 64 languages")
    parts = 1 << 30
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, parts * texts_per_language // r.n)])
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(parts)) < share[F.col("lang")]).distinct() if sizes else texts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for _, _, grams, begins in _grams(texts):
                    inside = np.ones(len(grams) + 3, bool)
                    inside[(begins[1:, None] - [1, 2, 3]).ravel()] = False
                    values, counts = np.unique(grams[inside[: len(grams)]], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(values), pa.string()), pa.array(values, pa.int64()), pa.array(counts, pa.int64())],
                        names=["lang", "gram", "n"],
                    )

    counts = chosen.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("lang"))
    held = (
        counts.withColumn("total", total)
        .where(F.col("n") >= F.col("total") * least_rate)
        .groupBy("lang")
        .agg(F.collect_list("gram").alias("grams"))
        .orderBy("lang")
        .collect()
    )
    kind = next((k for k in (np.uint8, np.uint16, np.uint32) if len(held) <= np.iinfo(k).bits), np.uint64)
    filters = LanguageFilter([r.lang for r in held], np.zeros(cells, kind))
    for l, row in enumerate(held):
        filters.add(l, np.array(row.grams, np.uint32))
    return filters


def with_language(docs: DataFrame, filters: LanguageFilter, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the rows, replacing columns of these names.

    The language with the highest share of the text's n-grams wins, the first
    by name on a tie; the share is the score.  A null text, or one without a
    letter, is ``und`` with score 0; so is every text if no language was learned.
    """

    @F.arrow_udf("lang string, score double")
    def judge(texts: pa.Array) -> pa.Array:
        if filters.languages:
            shares = filters.scores(texts)
            names = np.array(filters.languages, object)[shares.argmax(axis=1)]
        else:
            shares, names = np.zeros((len(texts), 1)), [UNKNOWN] * len(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(shares.max(axis=1))], names=["lang", "score"])

    has_letter: Column = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    kept = [F.col(c) for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, has_letter.alias("_has_letter"), judge(text_col).alias("_judged")).select(
        *kept,
        F.when(F.col("_has_letter"), F.col("_judged.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("_has_letter"), F.col("_judged.score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, told by filters learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    filters = learn_languages(docs.where(~held_out))
    return with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), filters).drop("text")
