"""Encode texts into the pieces of a SentencePiece model, and decode them again.

The model's byte-pair merges have one result for every text, and its pieces
can be found from left to right: a row of pieces is that result exactly if
each two neighbours, joined and encoded by themselves, stay these two pieces.
So every position of a text has one last piece, found among those that end
there, and a pointer back to where it begins: a Viterbi search in which one
path survives at each position.  All paths that can still be continued end
within the longest piece's length.  Where they run together, the pieces before
are final and are given out, so a search never holds more than a window of the
text.  The last piece of a position depends only on the text before it, so the
new words of many texts are searched in sorted order, each from where it departs
from the word before.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.tables import read_table

SPACE = "▁"

#: Characters of encoded words, and pairs of pieces, that a worker remembers at most; then it starts afresh.
_REMEMBERED = 2_000_000

#: Characters of texts whose new words are searched together.
_TOGETHER = 4_000_000


def default_model() -> str:
    """The byte-pair model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _words(line: str) -> list[str]:
    """The words of a line, each with the spaces in front of it."""
    spaced = line.replace(" ", "\n ")
    if "  " in line:
        spaced = spaced.replace(" \n ", "  ").replace(" \n ", "  ")
    return spaced.split("\n")


class PieceModel:
    """The pieces, scores and byte pieces of a model file, with search and decoding."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in ids]
        self.ids = {model.id_to_piece(i): i for i in ids if not special[i]}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.longest = max(map(len, self.ids))
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) < 256 or any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in self.ids):
            raise ValueError("the model must have all byte pieces and none that reaches into the next word or line")
        values = {i: bytes([b]) for b, i in self.bytes.items()}
        self.values = [values.get(i, b"" if special[i] else self.pieces[i].replace(SPACE, " ").encode()) for i in ids]
        self._stay: dict[tuple[str, str], bool] = {}
        self._codes = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        self._words: dict[str, bytes] = {}
        self._held = 0

    def _merged(self, text: str) -> list[str]:
        """Encode a short text by its definition: merge the pair with the best score, leftmost first."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _neighbours(self, pair: tuple[str, str]) -> bool:
        if len(self._stay) >= _REMEMBERED // 4:
            self._stay.clear()
        stay = self._stay[pair] = self._merged("".join(pair)) == [*pair]
        return stay

    def _last_piece(self, text: str, end: int, last: list[str], before: str = "") -> str:
        """The last piece of ``text[:end]``, given those of all earlier positions.

        ``before`` is the piece in front of the text, if any.
        """
        ids, stay = self.ids, self._stay
        begin = end - 1
        char = piece = text[begin]
        while True:
            if piece in ids or piece is char:
                left = last[begin] or before
                if not left:
                    return piece
                pair = (left, piece)
                if stay[pair] if pair in stay else self._neighbours(pair):
                    return piece
            begin -= 1
            piece = text[begin:end]

    def search(self, chars: Iterable[str], window: str = "", last: list[str] | None = None) -> Iterator[str]:
        """Give out the pieces of a text of any length while reading it.

        A character that no piece holds is given out as it is.  The search may
        go on from a text's beginning, ``window``, with ``last``, the last piece
        at each position of it; the positions that follow are added to ``last``
        until the first pieces are given out.
        """
        last = [""] if last is None else last
        before, end, full, last_piece = "", len(window), 8 * self.longest, self._last_piece
        for char in chars:
            window += char
            end += 1
            last.append(last_piece(window, end, last, before))
            if end >= full:
                ends = set(range(end - self.longest + 1, end + 1))
                while len(ends) > 1:
                    latest = max(ends)
                    ends.remove(latest)
                    ends.add(latest - len(last[latest]))
                boundary = ends.pop()
                if boundary:
                    yield from self._path(last, boundary)
                    before = last[boundary]
                    window, last, end = window[boundary:], ["", *last[boundary + 1 :]], end - boundary
        yield from self._path(last, end)

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        found = []
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _code(self, piece: str) -> bytes:
        """The id of a piece, or of each byte of a character without a piece, as 32-bit numbers."""
        return self._codes.get(piece) or np.array([self.bytes[b] for b in piece.encode()], np.int32).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Search new words and remember their ids, each from where it departs from the word before."""
        before, last = "", [""]
        for word in sorted(words):
            text, same = word.replace(" ", SPACE), 0
            for a, b in zip(before[: len(last) - 1], text):
                if a != b:
                    break
                same += 1
            del last[same + 1 :]
            self._words[word] = b"".join(map(self._code, self.search(text[same:], text[:same], last)))
            before = text

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text; no piece reaches from one word or line into the next."""
        if self._held > _REMEMBERED:
            self._words.clear()
            self._held = 0
        # Texts are cut into words twice: all their words at once would take many times the room of the texts.
        texts, new = [f" {text.replace(SPACE, ' ')}".split("\n") if text else [] for text in texts], set()
        for line in chain.from_iterable(texts):
            new.update(_words(line))
        new.difference_update(self._words)
        self._held += sum(map(len, new))
        self._learn(new)
        known, line_break = self._words.__getitem__, self._code("\n")
        return [np.frombuffer(line_break.join([b"".join(map(known, _words(line))) for line in text]), np.int32) for text in texts]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join([self.values[i] for i in ids]).decode(errors="replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=1)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_pieces(text: Column | str, model: str | None = None) -> Column:
    """Piece ids of a text as the model's own library gives them; null stays null, an empty text has none."""
    path = model or default_model()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _model(path)
        ends = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0), dtype=np.int64) // _TOGETHER
        cuts = [0, *np.flatnonzero(np.diff(ends)) + 1, len(texts)]
        ids = [i for a, b in pairwise(cuts) for i in encoder.encode(texts[a:b].to_pylist())]
        bounds = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, np.int32), *ids]), mask=texts.is_null())

    # Otherwise Spark would encode a text anew for every later use of its ids.
    return encode.asNondeterministic()(text)


def decode_pieces(ids: Column | str, model: str | None = None) -> Column:
    """The text of an array of piece ids; null stays null.

    An encoded text comes back exactly, but for the character U+2581, which
    the model itself uses for a space.  Bytes that are no UTF-8 become
    replacement characters.
    """
    # Spark looks the bytes up by itself: a second Python process beside the encoder would double its memory.
    values = F.split(F.lit(",".join([value.hex() for value in _model(model or default_model()).values])), ",")
    joined = F.unhex(F.array_join(F.transform(ids, lambda i: values[i]), ""))
    return F.regexp_replace(F.make_valid_utf8(joined.cast("string")), "^ ", "")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every whole document, and whether decoding them gives its text again."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    same = decode_pieces("pieces") == F.translate("text", SPACE, " ")
    return docs.withColumn("pieces", encode_pieces("text")).select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"), same.alias("restored")
    )
