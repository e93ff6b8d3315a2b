"""Structured Streaming over an image folder: transform files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.plans.image_jobs import TRANSFORMS, read_written, run_transforms
from tidemark.sources.files import qualified

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = ("path string, modificationTime timestamp, length bigint, "
                      "content binary")


def transforms_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                      seed: int = 0, files_per_batch: int | None = None) -> None:
    """Write the black-and-white, blurred and noisy copy of every file that lands.

    New files are read with the ``binaryFile`` source; each micro-batch runs the
    folder job on just its files.  Outputs already written are skipped and each
    batch's undecodable entries go to ``<out>/invalid/batch=<id>``, so a batch
    replayed after a restart neither repeats nor skips an image.  A batch holds all files
    that have landed, as each costs some seconds besides its images, which are read and
    written one by one by the tasks; ``files_per_batch`` makes smaller ones.
    """
    out = qualified(spark, out)
    source = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if files_per_batch is not None:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    stream = source.load(landing)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        run_transforms(spark, batch, out, TRANSFORMS, seed, report_to=f"{out}/invalid/batch={batch_id}")

    query = (stream.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_outputs(spark: SparkSession, out: str) -> DataFrame:
    """All written outputs as ``transform, image_id, height, width, n_channels, data``."""
    parts = [read_written(spark, f"{out}/{t}", None).select(F.lit(t).alias("transform"), "*")
             for t in TRANSFORMS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
