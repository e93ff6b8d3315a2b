"""Token counts of whole documents under a byte-level BPE vocabulary."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import bounded, vocabulary_text
from tidemark.llm.merging import RankMerger
from tidemark.llm.pretokens import Encoder


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``vocabulary`` is the path of a ``tokenizers`` file with a byte-level BPE model.
    Counts equal that library's for whole texts without added tokens; special strings
    inside a text count as one token.  Returns one row per input row with doc_id,
    n_bytes, n_tokens and over_limit.  A null text counts as empty; repeated rows are
    kept; other columns are ignored.  No rows are shuffled.
    """
    spec = vocabulary_text(vocabulary)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches):
        merger = RankMerger(spec)
        encoder = Encoder(merger.encode, merger.special)
        for batch in bounded(batches, "text"):
            text = batch.column("text")
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pc.fill_null(pc.binary_length(text), 0).cast(pa.int64()),
                pa.array(encoder.counts(text.to_pylist()), pa.int64()),
            ], ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select("doc_id", "text")
            .mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
