"""Sentencepiece ids and decoded texts, against the library on whole texts."""

import os
import random

import numpy as np
import pytest

from basketry.llm import queries, sentence_pieces

ODD_TEXTS = [None, "", " ", "  ", "a ", "▁", "a▁ b", "\0x", "<s> hi </s>", "<0x41>", "é\n\n x   ", "⁇", "\ufeffq",
             "\U0001F600 y", "\r\n", "x" * 30_000, "中" * 5_000, "a b  " * 4_000]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file)


def test_ids_and_texts_are_the_models_own(spark, model, model_file):
    rng = random.Random(4)
    texts = ODD_TEXTS + ["".join(rng.choice(" ▁ab\n 中é.<>") for _ in range(rng.randrange(40))) for _ in range(500)]
    docs = spark.createDataFrame([(i % 500, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = sentence_pieces.decode_ids(sentence_pieces.encode_texts(docs, model_file), model_file).collect()
    assert len(got) == len(texts)
    ids = [model.encode(t or "", add_bos=True, add_eos=True) for t in texts]
    assert sorted((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), r["text"]) for r in got) == sorted(
        (i % 500, x, model.decode(x)) for i, x in enumerate(ids))


def test_a_full_table_changes_no_id(model):
    import pyarrow as pa

    table = sentence_pieces._WordTable(model)
    texts = pa.array([f"word{i} of{i % 7}  " for i in range(300)])
    _, words = sentence_pieces.marked_words(texts)
    whole = table.encode(words)[0].tolist()
    sentence_pieces.WORDS_IN_TABLE, kept = 10, sentence_pieces.WORDS_IN_TABLE
    try:
        parts = [i for t in texts for i in table.encode(sentence_pieces.marked_words(pa.array([t.as_py()]))[1])[0].tolist()]
    finally:
        sentence_pieces.WORDS_IN_TABLE = kept
    assert whole == parts == [i for t in texts.to_pylist() for i in model.encode(t)]


def test_ids_that_no_text_has(spark, model, model_file):
    rows = [[300, 255 + 3], [], [5, 5, 1], [28705, 28705, 400], [1, 2], [200, 28705, 201]]
    table = spark.createDataFrame([(bytearray(np.array(x, "<u4").tobytes()),) for x in rows] + [(None,)], "ids binary")
    got = [r["text"] for r in sentence_pieces.decode_ids(table.coalesce(1), model_file).collect()]
    assert got == [model.decode(x) for x in rows] + [""]


def test_piece_ids_of_a_folder(spark, data_root, model):
    import hashlib

    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()
    got = sorted(tuple(r) for r in queries.piece_ids(spark, f"{data_root}/odd").collect())
    expected = []
    for r in docs:
        ids = model.encode(r["text"] or "", add_bos=True, add_eos=True)
        expected.append((r["doc_id"], len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(model.decode(ids).encode()).hexdigest()))
    assert got == sorted(expected)


def test_no_rows(spark, model_file):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert sentence_pieces.decode_ids(sentence_pieces.encode_texts(none, model_file), model_file).count() == 0
