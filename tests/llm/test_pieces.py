"""Piece ids against the model's own library, and texts restored from them."""

import random
import tracemalloc

import sentencepiece
from pyspark.sql import functions as F

from ledgerlake.llm.pieces import PieceModel, decode_pieces, default_model, document_pieces, encode_pieces

PARTS = ["a", "b", "the", " ", "  ", "\n", "é", "中", "😀", "▁", "①", "ing", "1", "...", "<", "t", "in", "==", "\t", "ß", "́"]


def test_ids_equal_the_library():
    model, library, rng = PieceModel(default_model()), sentencepiece.SentencePieceProcessor(model_file=default_model()), random.Random(7)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 16))) for _ in range(3000)]
    texts += ["".join(rng.choices("etaoinshrdlu", k=4000)), " " * 900 + "=" * 901, "中" * 5000]
    for text, ids in zip(texts, model.encode(texts), strict=True):
        assert list(ids) == library.encode(text), text
        assert model.decode(ids) == text.replace("▁", " ")


def test_known_words_take_little_room():
    """Many texts are encoded together; their words aren't all held at once."""
    model, texts = PieceModel(default_model()), ["ab cd " * 1000] * 200
    model.encode(texts[:1])
    tracemalloc.start()
    ids = model.encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(ids) == 200 and peak < 10 * sum(map(len, texts))


def test_long_words_leave_a_short_window():
    """Pieces of an endless word come out while it is still being read."""
    model, read = PieceModel(default_model()), 0

    def letters():
        nonlocal read
        for _ in range(20_000):
            read += 1
            yield "thequickbrownfox"[read % 16]

    given = 0
    for piece in model.search(letters()):
        given += len(piece)
        assert read - given <= 10 * model.longest


def test_columns(table):
    rows = [(1, None), (2, ""), (3, "Two  spaces, été\n"), (3, " x"), (None, "word " * 30_000)]
    df = table(rows, "doc_id long, text string").withColumn("pieces", F.lit(0))
    out = df.withColumn("ids", encode_pieces("text")).withColumn("back", decode_pieces("ids"))
    got = out.collect()
    assert len(got) == 5 and all(r.back == r.text for r in got)
    assert {r.text: r.ids for r in got}[""] == [] and {r.text: r.ids for r in got}[None] is None
    assert out.where("false").collect() == []


def test_every_document_is_encoded_once(spark, odd):
    """The ids are used three times: given back, counted and decoded."""
    found = document_pieces(spark, odd)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("encode(") == 1
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    rows = found.collect()
    assert found.columns == ["doc_id", "pieces", "n_pieces", "restored"] and len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        assert row.pieces == (None if text is None else library.encode(text))
        assert row.n_pieces == (None if text is None else len(row.pieces)) and row.restored == (None if text is None else True)


def test_one_python_process_a_task(spark, table, tmp_path):
    """Decoding runs in Spark itself, so the encoder's memory isn't taken twice."""
    table([(1, "Two words")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_pieces(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_any_ids_decode_alike(table):
    """The column gives the text that the model gives, also for bytes that are no UTF-8."""
    model, rng = PieceModel(default_model()), random.Random(5)
    # Broken characters, made up for the test: mostly single bytes in random order.
    ids = [rng.choices([*model.bytes.values(), *rng.sample(range(len(model.pieces)), 99)], k=rng.randint(0, 9)) for _ in range(500)]
    for row in table([(i,) for i in ids], "ids array<int>").withColumn("text", decode_pieces("ids")).collect():
        assert row.text == model.decode(row.ids)
