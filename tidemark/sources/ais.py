"""AIS daily export files: reading CSV by position and writing one file per export."""

from __future__ import annotations

import shutil
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import FloatType, StringType, StructField, StructType

from tidemark.sources.files import qualified, resolve

# The first five columns of an export, taken by position; the rest are ignored.
AIS_CSV_SCHEMA = StructType([
    StructField("report_time", StringType(), True),
    StructField("mobile_type", StringType(), True),
    StructField("mmsi", StringType(), True),
    StructField("latitude", FloatType(), True),
    StructField("longitude", FloatType(), True),
])

TEXT_OPTIONS = {"lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# A line that is one whole record: every quoted value in it also ends in it.
_VALUE = r'(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^",][^,]*+|)'
WHOLE_RECORD = rf"(?s)\A{_VALUE}(?:,{_VALUE})*+\z"
BLANKS_ONLY = r"\A[\x00-\x20]+\z"


def has_line_breaks(spark: SparkSession, paths: str | list[str]) -> bool:
    """Whether the exports hold a line that may not be one whole record."""
    line = F.col("value")
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(paths)
    return not lines.filter((line.contains('"') & ~line.rlike(WHOLE_RECORD))
                            | line.rlike(BLANKS_ONLY)).isEmpty()


def read_ais_csv(spark: SparkSession, paths: str | list[str], line_breaks: bool | None = None) -> DataFrame:
    """Read AIS CSV exports with a fixed, positional five-column schema.

    The header row is skipped without looking at its names, columns after the fifth
    are dropped, an unparsable number or a short row gives NULL (``PERMISSIVE``; no
    row is dropped), and text keeps its blanks and leading zeros.  Quoted text may hold
    line breaks; exports with such text are read by one task a file, all others in
    splits.  Say in ``line_breaks`` which they are to save the scan that finds out.
    """
    if line_breaks is None:
        line_breaks = has_line_breaks(spark, paths)
    return (spark.read.schema(AIS_CSV_SCHEMA)
            .option("header", True).option("enforceSchema", True)
            .option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", True)
            .option("multiLine", line_breaks).options(**TEXT_OPTIONS)
            .csv(paths))


def write_daily_csv(reports: DataFrame, folder: str) -> None:
    """Write reports as daily exports: one CSV file, with a header, per ``source_file``.

    Every column is written in table order; floats as text that reads back to the
    same value and text unchanged.  Each export lands in ``folder/export=<name>/``.
    In a ``file:`` folder all tasks write pieces of the exports and then copy them to
    their places in the one file.  Other stores take a file from one writer only, so
    there one task writes each export.
    """
    spark = reports.sparkSession
    exports = reports.withColumn("export", F.col("source_file"))
    target = qualified(spark, folder)
    if not target.startswith("file:"):
        _write_csv(exports.repartition("export"), folder, header=True)
        return
    place = Path(resolve(target)[1])
    before = set(place.glob("export=*/part-*.csv"))
    _write_csv(exports, folder, header=False)
    names = F.struct(*[F.lit(name).alias(f"c{k}") for k, name in enumerate(reports.columns)])
    header = spark.range(1).select(F.to_csv(names, TEXT_OPTIONS)).first()[0] + "\n"
    _join_pieces(spark, sorted(set(place.glob("export=*/part-*.csv")) - before), header.encode())


def _write_csv(exports: DataFrame, folder: str, header: bool) -> None:
    (exports.write.mode("overwrite").partitionBy("export")
     .option("header", header).options(**TEXT_OPTIONS).csv(folder))


def _join_pieces(spark: SparkSession, pieces: list[Path], header: bytes) -> None:
    """Make one file, begun by the header, of the pieces in each folder, in order of their names."""
    if not pieces:
        return
    joined, ends, copies = {}, {}, []
    for piece in pieces:
        if piece.parent not in joined:
            joined[piece.parent] = piece.parent / f".{uuid.uuid4().hex}.tmp"
            joined[piece.parent].write_bytes(header)
            ends[piece.parent] = len(header)
        copies.append((str(piece), str(joined[piece.parent]), ends[piece.parent]))
        ends[piece.parent] += piece.stat().st_size
    spark.sparkContext.parallelize(copies, len(copies)).foreach(_copy_piece)
    for piece in pieces:
        piece.unlink()
        piece.with_name(f".{piece.name}.crc").unlink(missing_ok=True)
    for parent, whole in joined.items():
        whole.rename(parent / "reports.csv")


def _copy_piece(copy: tuple[str, str, int]) -> None:
    piece, whole, start = copy
    with open(piece, "rb") as source, open(whole, "r+b") as target:
        target.seek(start)
        shutil.copyfileobj(source, target, 1 << 22)
