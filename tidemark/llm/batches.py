"""Arrow batches of bounded size, and folders that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tidemark.session import checkpoint_root

BATCH_BYTES = 8 << 20


def bounded(batches: Iterable[pa.RecordBatch], column: str,
            size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``size`` bytes at most.

    A single longer value still makes a batch of its own.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = total = 0
        for row, length in enumerate(lengths):
            if total and total + length > size:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += length
        if start < len(lengths):
            yield batch.slice(start)


def vocabulary_text(path: str) -> bytes:
    """The bytes of a vocabulary file; tasks get them with their code, not by path."""
    with open(path, "rb") as file:
        return file.read()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table under the shared folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
