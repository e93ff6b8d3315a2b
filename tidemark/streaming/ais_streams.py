"""Structured Streaming over AIS export files landing in a folder.

Each export file is one micro-batch, or all that landed since the last run is one where
large exports come in several files; ``foreachBatch`` hands it to a
:class:`~tidemark.streaming.track_store.TrackStore`.  The stream's
checkpoint records which files were read, and the store's updates recompute from
stored data, so a micro-batch replayed after a restart rewrites the same results:
no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.streaming.track_store import REPORT_COLUMNS, TrackStore


def report_stream(spark: SparkSession, landing: str, schema: StructType | str,
                  file_format: str = "parquet", files_per_batch: int | None = 1) -> DataFrame:
    """Raw reports from the export files in ``landing``, oldest file first.

    A batch must hold whole exports, as loading an export replaces what is stored of it.
    For exports of several files, ``files_per_batch`` None makes one batch of all files that
    have landed; start the stream when an export is complete.
    """
    stream = spark.readStream.format(file_format).schema(schema).option("latestFirst", False)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.load(landing)


def _run(stream: DataFrame, checkpoint: str, handle) -> None:
    def each_batch(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.select(*REPORT_COLUMNS).persist()  # the store reads no others
        try:
            handle(batch)
        finally:
            batch.unpersist()

    query = (stream.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_stream(spark: SparkSession, landing: str, schema, store: TrackStore,
                  checkpoint: str, files_per_batch: int | None = 1) -> TrackStore:
    """Load every export that has landed into the store's positions and quarantine."""
    _run(report_stream(spark, landing, schema, files_per_batch=files_per_batch), checkpoint, store.ingest)
    return store


def totals_stream(spark: SparkSession, landing: str, schema, store: TrackStore,
                  checkpoint: str, files_per_batch: int | None = 1) -> TrackStore:
    """Keep the store's per-vessel and per-hour distances current as exports land."""
    _run(report_stream(spark, landing, schema, files_per_batch=files_per_batch), checkpoint, store.apply)
    return store
