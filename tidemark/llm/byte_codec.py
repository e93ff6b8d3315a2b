"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

The model is serialised directly from the vocabulary: each token's bytes are written as
printable characters, its score is its negative rank and nothing is normalised, so
sentencepiece merges pairs in exactly the order of the ranks.
"""

from __future__ import annotations

import base64
import struct

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tidemark.llm.batches import bounded, vocabulary_text
from tidemark.llm.pretokens import PATTERN, Encoder, byte_characters, gather


def read_ranks(data: bytes) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line) by rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, data.splitlines())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[r] for r in range(len(ranks))]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: varint, 32-bit float or length-delimited."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks.

    One unknown piece, which the library asks for, follows the last token; no text
    produces it, because every single byte is a token.
    """
    letters = byte_characters()
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, "".join(letters[b] for b in token).encode()) + _field(2, -float(rank))
              + _field(3, normal) for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    # No dummy prefix, no removal of extra spaces, no escaping of spaces.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteCodec:
    """Encodes pre-tokens with the piece model and decodes ids by the inverse mapping."""

    def __init__(self, rank_file: bytes):
        tokens = read_ranks(rank_file)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=piece_model(tokens))
        self._whole = {token: rank for rank, token in enumerate(tokens)}
        self._letters = dict(enumerate(byte_characters()))
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._starts = np.cumsum(self._lengths) - self._lengths

    def encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of strings that begin and end between pre-tokens, and their number."""
        split = [PATTERN.findall(unit) for unit in units]
        known, new = {}, []
        for piece in {p for row in split for p in row}:
            raw = piece.encode()
            if (rank := self._whole.get(raw)) is not None:
                known[piece] = [rank]  # a pre-token that is a token needs no merging
            else:
                new.append((piece, raw.decode("latin-1").translate(self._letters)))
        known.update(zip((p for p, _ in new),
                         self._model.encode([text for _, text in new], num_threads=1)))
        rows = [[i for piece in row for i in known[piece]] for row in split]
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return np.fromiter((i for row in rows for i in row), np.int32, int(lengths.sum())), lengths

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return gather(self._bytes, self._starts[ids], self._lengths[ids]).tobytes()


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Token ids of every whole document under a byte-level rank file.

    ``ranks`` is the file's path.  Returns one row per input row with doc_id and ids
    (array of int), without special tokens.  A null text gives no ids; repeated rows
    are kept; other columns are ignored.  No rows are shuffled.
    """
    spec = vocabulary_text(ranks)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches):
        encoder = Encoder(ByteCodec(spec).encode)
        for batch in bounded(batches, "text"):
            ids = [*encoder.ids(batch.column("text").to_pylist())]
            offsets = np.r_[0, np.cumsum([len(x) for x in ids])].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            ], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """Adds ``data``, the bytes that a row's ``ids`` stand for, to doc_id and ids.

    Null ids give null data.
    """
    spec = vocabulary_text(ranks)
    id_type = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches):
        codec = ByteCodec(spec)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                data = [None if not row.is_valid else codec.decode(row.values.to_numpy())
                        for row in part.column("ids")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("ids"), pa.array(data, pa.binary())],
                    ["doc_id", "ids", "data"])

    return (encoded.select("doc_id", "ids")
            .mapInArrow(decode, f"doc_id {id_type}, ids array<int>, data binary"))
