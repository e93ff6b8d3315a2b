"""Image folders as tables: listing a folder and naming its entries."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.sources.files import TEMPORARY_NAME, resolve


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a flat folder with Spark's ``binaryFile`` source, one row per file.

    Columns ``path, modification_time, length, content`` (the source's
    ``modificationTime`` renamed to the stored listings' name); the content is read
    on the executors, lazily, only when a later step needs it.
    """
    return (spark.read.format("binaryFile").load(folder)
            .withColumnRenamed("modificationTime", "modification_time"))


def hidden_files(spark: SparkSession, folder: str, content: bool = True) -> DataFrame:
    """The files of a folder that Spark's file sources skip: names with a leading '.' or '_'.

    Columns ``path, length`` and, if asked for, ``content``.  One task lists the names,
    the files are read by all.  Unfinished files of running writers are left out.
    """
    def names(batches):
        fs, base = resolve(folder)
        for _ in batches:
            found = [f for f in fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
                     if f.type == pafs.FileType.File and f.base_name[0] in "._"
                     and not re.fullmatch(TEMPORARY_NAME, f.base_name)]
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{f.base_name}" for f in found],
                                              "length": [f.size for f in found]}, listed)

    def contents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = resolve(row["path"])
                with fs.open_input_stream(path) as file:
                    yield pa.RecordBatch.from_pylist([row | {"content": file.read()}], read)

    columns = "path string, length bigint"
    listed = to_arrow_schema(StructType.fromDDL(columns))
    read = to_arrow_schema(StructType.fromDDL(f"{columns}, content binary"))
    files = spark.range(0, 1, 1, 1).mapInArrow(names, columns)
    return files.repartition("path").mapInArrow(contents, f"{columns}, content binary") if content else files


def entry_name(path: Column) -> Column:
    """The text after the last '/', exactly: the image key."""
    return F.substring_index(path, "/", -1)


def dir_scan(listing: DataFrame) -> DataFrame:
    """One row per folder entry: ``image_id``, ``length``, ``modification_time``."""
    return listing.select(entry_name(F.col("path")).alias("image_id"), "length",
                          "modification_time")
