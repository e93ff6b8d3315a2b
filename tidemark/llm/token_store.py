"""Token ids on disk: small zstandard frames with a shared dictionary, readable one by one.

A store is a folder of three Parquet tables, so that any file system Spark knows will
do and a task that is run again leaves no half-written file:

* ``blocks``: runs of documents in ascending doc_id order.  ``frames`` holds one
  zstandard frame after the other, each a document's ids as little-endian integers of
  ``width`` bytes; ``doc_ids``, ``offsets`` (where a frame begins) and ``lengths``
  (ids in it) are the index; ``dictionary`` names the dictionary by its SHA-256.
* ``parts``: for each part of the blocks the number of ids before it.
* ``dictionary``: the shared dictionary, and its SHA-256.
"""

from __future__ import annotations

import hashlib
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tidemark.llm.batches import bounded, vocabulary_text
from tidemark.llm.pretokens import Encoder

DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 1 << 20
JOINED = 100  # chunks that are encoded in one string

_BLOCK = ("part int, first_start long, first_id {0}, last_id {0}, doc_ids array<{0}>, "
          "offsets array<int>, lengths array<int>, tokens long, width int, dictionary string, frames binary")


def _encoder(spec: bytes) -> Encoder:
    """An encoder that asks the tokenizers library for the ids of new chunks.

    Many chunks go to the library in one string, which costs a third less than one by
    one.  They are only joined where white space begins, which no token crosses, and
    told apart again by how many bytes each token stands for.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    tokenizer = Tokenizer.from_str(spec.decode())
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, number in tokenizer.get_vocab().items():
        sizes[number] = len(token)  # a character for each byte

    def encode(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        heads = [k for k, (last, unit) in enumerate(zip([" ", *units], units))
                 if k % JOINED == 0 or last[-1:].isspace() or unit[:1] not in (" ", "\n")]
        texts = ["".join(units[k:end]) for k, end in zip(heads, [*heads[1:], len(units)])]
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.int32)
        ends = np.cumsum([len(unit.encode()) for unit in units])
        return ids, np.diff(np.searchsorted(np.cumsum(sizes[ids]), ends, "right"), prepend=0)

    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    return Encoder(encode, special)


def _width(spec: bytes) -> int:
    return 2 if Tokenizer.from_str(spec.decode()).get_vocab_size() <= 1 << 16 else 4


def train_dictionary(docs: DataFrame, spec: bytes, samples: int = 1000,
                     characters: int = 4000) -> bytes:
    """A dictionary trained on the serialised ids of some documents.

    It only affects how small the frames get.  The sample is bounded by its parameters:
    the ``samples`` documents whose id has the lowest hash, ``characters`` of each.
    """
    # Ids first: a task then sends the driver no more text than it has of the sample.
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(samples).collect()
    rows = (docs.where(F.col("doc_id").isin([r["doc_id"] for r in chosen if r["doc_id"] is not None]))
            .select(F.substring("text", 1, characters).alias("text")).dropna().orderBy("text").limit(samples).collect())
    kind = f"<u{_width(spec)}"
    ids = [x.astype(kind).tobytes() for x in _encoder(spec).ids([r.text for r in rows])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: its ids are the dictionary
        return b"".join(ids)[-DICTIONARY_BYTES:] or b"\0" * 8


def write_tokens(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 0) -> None:
    """Encode every whole document and store its ids, followed by ``end_id``.

    ``vocabulary`` is the path of a ``tokenizers`` file; special strings inside texts
    are encoded as that library does by default.  Documents are stored in ascending
    doc_id order (null first, equal ids by text); a null text counts as empty.
    ``folder`` must not exist yet.
    """
    spark, spec = docs.sparkSession, vocabulary_text(vocabulary)
    shared = train_dictionary(docs, spec)
    digest, width = hashlib.sha256(shared).hexdigest(), _width(spec)
    spark.createDataFrame([(digest, shared)], "sha256 string, data binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    schema = _BLOCK.format(docs.schema["doc_id"].dataType.simpleString())
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    # A Python worker keeps a broadcast value from task to task, and with it what its encoder has learned.
    shelf = spark.sparkContext.broadcast({"vocabulary": spec})

    def blocks(batches):
        kept = shelf.value
        if "encoder" not in kept:
            kept["encoder"] = _encoder(kept["vocabulary"])
        encoder = kept["encoder"]
        ready = zstandard.ZstdCompressionDict(shared)
        ready.precompute_compress(level=3)  # else every frame would digest it anew
        packer = zstandard.ZstdCompressor(dict_data=ready, write_content_size=True)
        part, start = TaskContext.get().partitionId(), 0
        frames, keys, lengths, offsets = bytearray(), [], [], []

        def block():
            known = [k for k in keys if k is not None]
            return {"part": part, "first_start": start, "first_id": min(known, default=None),
                    "last_id": max(known, default=None), "doc_ids": keys, "offsets": offsets,
                    "lengths": lengths, "tokens": sum(lengths), "width": width,
                    "dictionary": digest, "frames": bytes(frames)}

        for batch in bounded(batches, "text"):
            for key, ids in zip(batch.column("doc_id").to_pylist(), encoder.ids(batch.column("text").to_pylist())):
                offsets.append(len(frames))
                keys.append(key)
                lengths.append(len(ids) + 1)
                frames += packer.compress(np.append(ids, end_id).astype(f"<u{width}").tobytes())
                if len(frames) >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist([block()], arrow)
                    start += sum(lengths)
                    frames, keys, lengths, offsets = bytearray(), [], [], []
        if keys:
            yield pa.RecordBatch.from_pylist([block()], arrow)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, schema).write.option("compression", "none").parquet(f"{folder}/blocks"))
    # One row for each part, that is, for each task that wrote.
    parts = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    parts.select("part", before.alias("part_start")).write.parquet(f"{folder}/parts")


def _dictionary(spark: SparkSession, folder: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{folder}/dictionary").first()
    if hashlib.sha256(row["data"]).hexdigest() != row["sha256"]:
        raise ValueError(f"the dictionary of {folder} is damaged")
    return row["sha256"], bytes(row["data"])


def read_tokens(spark: SparkSession, folder: str, doc_id=None) -> DataFrame:
    """The stored documents: doc_id, start, n_tokens and ids.

    ``start`` is the number of ids of all documents before, ``ids`` the document's ids
    as little-endian 32-bit integers.  With ``doc_id``, only the blocks that can hold
    that document are read and only its frame is unpacked.
    """
    digest, shared = _dictionary(spark, folder)
    blocks = spark.read.parquet(f"{folder}/blocks")
    id_type = blocks.schema["first_id"].dataType.simpleString()
    if doc_id is not None:
        blocks = blocks.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    placed = (blocks.join(spark.read.parquet(f"{folder}/parts"), "part")
              .select((F.col("part_start") + F.col("first_start")).alias("start"),
                      "doc_ids", "offsets", "lengths", "width", "dictionary", "frames"))

    def unpack(batches):
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared))
        for batch in batches:
            for row in range(batch.num_rows):
                block = {k: v[0] for k, v in batch.slice(row, 1).to_pydict().items()}
                if block["dictionary"] != digest:
                    raise ValueError(f"a block needs dictionary {block['dictionary']}")
                frames, bounds = memoryview(block["frames"]), [*block["offsets"], len(block["frames"])]
                starts = block["start"] + np.cumsum([0, *block["lengths"]])
                out = [(key, int(starts[k]), block["lengths"][k],
                        np.frombuffer(unpacker.decompress(frames[bounds[k]:bounds[k + 1]]),
                                      f"<u{block['width']}").astype("<u4").tobytes())
                       for k, key in enumerate(block["doc_ids"]) if doc_id is None or key == doc_id]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)],
                                                     ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(unpack, f"doc_id {id_type}, start long, n_tokens long, ids binary")
