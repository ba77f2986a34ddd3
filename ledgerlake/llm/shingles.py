"""Word shingles of texts as 64-bit hashes, computed on whole Arrow columns with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z are lower-cased first.  A text's set holds its
distinct runs of ``width`` words.  A text with fewer words has one shingle,
the whole sequence, and a text without words (or a null) has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20

_random = np.random.Generator(np.random.PCG64(20))
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; nulls count as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes (a longer row is a range of its own)."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end
        row = end


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and the index of each row's first word (one more entry than rows)."""
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    first_word = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), first_word
    letters = np.flatnonzero(inside)
    heads = np.flatnonzero(begins[letters])
    sizes = np.diff(np.append(heads, len(letters)))
    place = np.arange(len(letters)) - np.repeat(heads, sizes)
    powers = np.full(int(sizes.max()), _STEP)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = _BYTE_VALUE[_LOWER[data[letters]]] * powers[place]
    return mix(np.add.reduceat(values, heads) + sizes.astype(np.uint64)), first_word


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a string column."""
    data, offsets = utf8_column(column)
    weights = np.multiply.accumulate(np.full(width, _STEP * np.uint64(3)))
    for row, end in chunks(offsets):
        base = offsets[row]
        words, first = _word_hashes(data[base : offsets[end]], offsets[row : end + 1] - base)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for j in range(width):
            runs += words[j : j + len(runs)] * weights[j]
        runs = mix(runs)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                yield mix(np.array([(words[a:b] * weights[: b - a]).sum() + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
