"""A decoded-images catalog kept current by merging folder entries, keyed by file name.

The stored versions (Parquet) hold every entry that was the newest of its ``image_id`` when
it was merged: its ``modification_time`` and its pixels, or why it does not decode.  A
merge only appends; what is stored is never rewritten, however small the batch.  The
catalog is the newest version of each image, without those whose newest does not decode.
An entry that is not newer than the stored ones is skipped, so merging a batch twice or
again after a stop leaves the same catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.operators import images as im
from tidemark.session import job_folder, stored
from tidemark.sources.files import exists, qualified
from tidemark.sources.images import entry_name

CATALOG_COLUMNS = im.IMAGE_COLUMNS + ["modification_time"]
_VERSIONS = im.IMAGE_SCHEMA + ", modification_time timestamp, length bigint, error string"


def _versions(spark: SparkSession, root: str) -> DataFrame:
    path = qualified(spark, f"{root}/versions")
    return spark.read.schema(_VERSIONS).parquet(path) if exists(path) else spark.createDataFrame([], _VERSIONS)


def _newest(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of each image; only images with several are looked up."""
    versions = _versions(spark, root)
    replaced = (versions.groupBy(F.col("image_id").alias("__id"))
                .agg(F.max("modification_time").alias("__newest"), F.count("*").alias("__n")).where("__n > 1"))
    return versions.join(replaced, F.expr("image_id = __id AND modification_time < __newest"), "left_anti")


def merge_entries(spark: SparkSession, root: str, entries: DataFrame) -> None:
    """Merge one batch of folder entries (``path, modification_time, length, content``)."""
    seen = _versions(spark, root).groupBy("image_id").agg(F.max("modification_time").alias("__seen"))
    newest = Window.partitionBy("image_id").orderBy(F.col("modification_time").desc(), "path")
    named = stored(entries.withColumn("image_id", entry_name(F.col("path"))).join(seen, "image_id", "left")
                   .filter(F.col("__seen").isNull() | (F.col("modification_time") > F.col("__seen")))
                   .withColumn("__rank", F.row_number().over(newest)).filter(F.col("__rank") == 1))
    if named.isEmpty():
        return
    (im.decode_entries(named, True, keep=("modification_time",))
     .select(*CATALOG_COLUMNS, "length", "error").write.mode("append").parquet(f"{root}/versions"))


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """The current catalog: one row per image whose newest entry decodes."""
    return _newest(spark, root).filter(F.col("error").isNull()).select(*CATALOG_COLUMNS)


def undecodable(spark: SparkSession, root: str) -> DataFrame:
    """Names whose newest entry does not decode: ``image_id, length, reason``."""
    return (_newest(spark, root).filter(F.col("error").isNotNull())
            .select("image_id", "length", F.col("error").alias("reason")))


def merge_listing(spark: SparkSession, root: str, listing: DataFrame,
                  batch_seconds: int = 7 * 86400) -> DataFrame:
    """Merge a folder listing in batches of ``batch_seconds`` of modification time, oldest first.

    The batch keys (a few per listing) are collected to order the merges.
    """
    keyed = listing.withColumn(
        "__batch", F.floor(F.unix_seconds(F.col("modification_time")) / batch_seconds))
    keys = sorted(r["__batch"] for r in keyed.select("__batch").distinct().collect())
    for key in keys:
        merge_entries(spark, root, keyed.filter(F.col("__batch") == key).drop("__batch"))
    return catalog(spark, root)


def catalog_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the catalog of the general image folder week by week, then merge it again."""
    root = job_folder(spark, "image_catalog")
    listing = spark.read.parquet(f"{tables_dir.rstrip('/')}/image_files.parquet")
    merge_listing(spark, root, listing)
    return merge_listing(spark, root, listing)
