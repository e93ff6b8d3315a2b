"""The piece codec against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from tidemark.llm import piece_codec

# Made up for the test: blanks, control strings, bytes, signs that no piece holds.
TEXTS = ["", None, " ", "  a", "a  b ", "\n\n x\t\ty", "<s>x</s> <0x0A>", "▁a ▁▁b", "a\0b", "中文字符 😀 ², x².", "word " * 3000,
         " " * 37 + "x"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec(path):
    with open(path, "rb") as file:
        return piece_codec.PieceCodec(file.read(), memory=1000)


def test_ids_equal_the_library(library, codec):
    draw = random.Random(4)
    pieces = [library.id_to_piece(i) for i in range(259, library.vocab_size())]
    texts = [" " * n + "the a" + " " * n for n in range(40)]
    texts += ["".join(draw.choices(pieces, k=draw.randint(1, 6))) for _ in range(10_000)]
    texts += ["".join(draw.choices("theinora  aaa▁ñé😀中\n12.,", k=draw.randint(1, 24))) for _ in range(10_000)]
    for text in texts:
        ids = library.encode(text)
        assert codec.encode(text).tolist() == ids
        assert codec.decode(np.array(ids, int)) == library.decode(ids)


def test_any_ids_decode_as_in_the_library(library, codec):
    draw = random.Random(5)
    for _ in range(10_000):
        ids = [draw.randrange(draw.choice([300, library.vocab_size()])) for _ in range(draw.randint(0, 8))]
        assert codec.decode(np.array(ids, int)) == library.decode(ids)


def test_long_texts_are_cut_between_words():
    text = "ab  cd.\n\nef " * 50
    parts = [*piece_codec._parts(text, 7)]
    assert "".join(parts) == text and len(parts) > 40
    assert all(p[0] == " " for p in parts[1:]) and not any(p[-1] == " " for p in parts[:-1])


def test_documents(spark, path, library):
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "b", None)],
                                 "doc_id long, text string, ids string")
    got = piece_codec.decode_documents(piece_codec.encode_documents(docs, path), path).collect()
    assert len(got) == len(TEXTS) + 2
    for row in got:
        ids = library.encode("b" if row.doc_id is None else TEXTS[row.doc_id] or "")
        assert (row.ids, row.text) == (ids, library.decode(ids))
    assert piece_codec.encode_documents(docs.limit(0), path).count() == 0
