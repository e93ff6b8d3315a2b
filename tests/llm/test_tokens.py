"""Token counts, codec and store against the public tokenizer libraries."""

import base64
import os

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tidemark.llm import byte_codec, token_counts, token_store
from tidemark.llm.batches import new_folder
from tidemark.llm.merging import RankMerger
from tidemark.llm.pretokens import Encoder, slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made up for the test: blanks of all kinds, runs, contractions, scripts, special strings.
TEXTS = ["", None, " ", "  a", "a  b ", "a \n b", "\n\n\nx", "x\n\n", "a" * 50, "don't we'll 'tis", "tab\t b\t\tc",
         "a\x1c b\x1d\x1dc!\x1e?", "　a　b \xa0c", "12 345  678", "é 😀😀 中文字符", "!!!\r\n\r\nfoo",
         "<|endoftext|> a <|endoftext|><|endoftext|>b ", "word " * 3000]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(n, t, "x") for n, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "b", None)],
                                 "doc_id long, text string, ids string")


def test_merging_equals_the_library_for_every_blank(folder):
    path = f"{folder}/byte_bpe_50k.json"
    merger, library = RankMerger(open(path).read()), Tokenizer.from_file(path)
    encoder = Encoder(merger.encode, merger.special, memory=100)
    texts = TEXTS + [f"a{chr(c)}b !{chr(c)}! {chr(c)} {chr(c)}{chr(c)}1" for c in [*range(0x250), *range(0x2000, 0x2070)]]
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in encoder.ids(texts)] == expected
    assert encoder.counts(texts).tolist() == [len(x) for x in expected]
    joined = token_store._encoder(open(path, "rb").read())
    assert [x.tolist() for x in joined.ids(texts)] == expected


def test_encoder_forgets_only_rare_chunks():
    asked = []

    def encode(units):  # stands in for a tokenizer: the ids are the characters' numbers
        asked.extend(units)
        return np.array([ord(c) for u in units for c in u], np.int32), np.array([len(u) for u in units], np.int64)

    encoder = Encoder(encode, memory=8)
    for n in range(50):
        text = f" often seen x{n} y{n} seen often"
        assert [x.tolist() for x in encoder.ids([text])] == [[ord(c) for c in text]]
    assert asked.count(" seen") == asked.count(" often") == 1 and len(asked) > 100


def test_long_texts_are_cut_between_pretokens():
    text = "ab  cd\n\nef " * 50
    parts = [*slices(text, 7)]
    assert "".join(parts) == text and len(parts) > 40
    assert all(p[0].isspace() for p in parts[1:]) and not any(p[-1].isspace() for p in parts[:-1])


def test_counts(texts, folder):
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    got = token_counts.count_tokens(texts, f"{folder}/byte_bpe_50k.json", limit=100).collect()
    assert len(got) == len(TEXTS) + 2
    for row in got:
        text = "b" if row.doc_id is None else TEXTS[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 100)


def test_codec_round_trip(texts, folder):
    path = f"{folder}/byte_bpe_multi_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_codec.decode_documents(byte_codec.encode_documents(texts, path), path).collect()
    assert len(got) == len(TEXTS) + 2
    for row in got:
        text = "b" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.data).decode() == text


def test_store_round_trip(spark, texts, folder):
    path = f"{folder}/byte_bpe_50k.json"
    library, place = Tokenizer.from_file(path), new_folder(spark, "tokens")
    token_store.write_tokens(texts, path, place)
    got = sorted(token_store.read_tokens(spark, place).collect(), key=lambda r: r.start)
    keys = sorted([*range(len(TEXTS)), 3])
    assert [r.doc_id for r in got] == [None, *keys]
    start = 0
    for row in got:
        text = "b" if row.doc_id is None else TEXTS[row.doc_id] or ""
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    one = token_store.read_tokens(spark, place, 9).collect()
    assert [r.doc_id for r in one] == [9]


def test_empty_tables(spark, texts, folder):
    none, place = texts.limit(0), new_folder(spark, "tokens")
    assert token_counts.count_tokens(none, f"{folder}/byte_bpe_50k.json").count() == 0
    assert byte_codec.encode_documents(none, f"{folder}/byte_bpe_multi_50k.tiktoken").count() == 0
    token_store.write_tokens(none, f"{folder}/byte_bpe_50k.json", place)
    assert token_store.read_tokens(spark, place).count() == 0
