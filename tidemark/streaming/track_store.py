"""An incrementally maintained store of vessel positions and distance totals.

Layout under one root folder (shared storage):

* ``positions/``  valid reports, partitioned by ``source_file`` and UTC ``day``;
* ``quarantine/`` rejected reports with their reasons, partitioned by ``source_file``;
* ``segments/``   hour-segment summaries (see :mod:`tidemark.operators.segments`),
  partitioned by ``day``;
* ``totals/``     one row per vessel with its plausible km, in buckets of vessels;
* ``files_done/`` the export files already applied.

Applying an export file replaces that file's partitions, recomputes the summaries
of the (vessel, hour) segments it touches from all stored positions of those hours,
and recomputes the totals of the vessels it touches from their summaries.  Every
step recomputes from stored data instead of adding deltas, so applying a file
twice, or again after a stop at any point, leaves the same store; late rows simply
revise the segments and totals they fall into.  The work per file is bounded by the
days and vessels it touches, not by the size of the store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.functions.time import utc_day
from tidemark.operators.reports import with_report_checks
from tidemark.operators.segments import (DEFAULT_UNIT_SECONDS, period_totals, segment_summaries,
                                         stitch_segments, unit_of, vessel_totals)
from tidemark.session import checkpoint_root, stored
from tidemark.sources.files import exists, qualified

REPORT_COLUMNS = ["report_time", "mobile_type", "mmsi", "latitude", "longitude", "source_file"]
POSITION_COLUMNS = ["mmsi", "ts", "day", "latitude", "longitude", "mobile_type", "source_file"]
POSITIONS_SCHEMA = ("mmsi string, ts bigint, latitude float, longitude float, "
                    "mobile_type string, day date, source_file string")
QUARANTINE_COLUMNS = ["report_time", "mmsi", "latitude", "longitude", "source_file",
                      "bad_time", "bad_position"]
QUARANTINE_SCHEMA = ("report_time string, mmsi string, latitude float, longitude float, "
                     "bad_time boolean, bad_position boolean, source_file string")
TOTALS_SCHEMA = "mmsi string, total_km double, bucket int"
BUCKETS = 32


def _bucket(mmsi: Column) -> Column:
    return F.pmod(F.xxhash64(mmsi), F.lit(BUCKETS)).cast("int")


def _same_key(left: DataFrame, right: DataFrame, cols):
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


class TrackStore:
    """Positions, quarantine and distance state for a stream of AIS export files."""

    def __init__(self, spark: SparkSession, root: str,
                 unit_seconds: int = DEFAULT_UNIT_SECONDS):
        self.spark = spark
        self.root = qualified(spark, root)
        self.unit_seconds = unit_seconds
        checkpoint_root(spark)

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Tables ---------------------------------------------------------------

    def positions(self) -> DataFrame:
        """The positions table: one row per valid report, repeats kept."""
        if not exists(self._path("positions")):
            return self.spark.createDataFrame([], POSITIONS_SCHEMA).select(*POSITION_COLUMNS)
        return (self.spark.read.schema(POSITIONS_SCHEMA).parquet(self._path("positions"))
                .filter(F.col("ts").isNotNull()).select(*POSITION_COLUMNS))

    def quarantine(self) -> DataFrame:
        """Rejected reports with ``bad_time`` and ``bad_position``."""
        return (self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self._path("quarantine"))
                .filter(F.col("bad_time").isNotNull()).select(*QUARANTINE_COLUMNS))

    def segments(self) -> DataFrame | None:
        if not exists(self._path("segments")):
            return None
        return self.spark.read.parquet(self._path("segments"))

    def totals(self) -> DataFrame:
        """Plausible km per vessel over everything applied so far."""
        return (self.spark.read.schema(TOTALS_SCHEMA).parquet(self._path("totals"))
                .select("mmsi", "total_km"))

    def period_totals(self, period: str) -> DataFrame:
        """Plausible km and report counts per vessel and UTC 'hour' or 'day'."""
        return period_totals(stitch_segments(self.segments()), period, self.unit_seconds)

    def files_done(self) -> set[str]:
        if not exists(self._path("files_done")):
            return set()
        rows = self.spark.read.parquet(self._path("files_done")).collect()
        return {r.source_file for r in rows}

    # Steps ----------------------------------------------------------------

    def ingest(self, reports: DataFrame) -> None:
        """Write the valid rows of ``reports`` to positions and the rest to quarantine.

        All that is stored of the files present in ``reports`` is replaced, so a
        corrected file can be loaded again.  Other files are left alone.
        """
        checked = with_report_checks(reports)
        valid = (checked.filter(~F.col("bad_time") & ~F.col("bad_position"))
                 .withColumn("day", utc_day(F.col("ts"))).select(*POSITION_COLUMNS))
        rejected = (checked.filter(F.col("bad_time") | F.col("bad_position"))
                    .select(*QUARANTINE_COLUMNS))
        files = reports.select("source_file").distinct()
        self._replace("positions", valid, files, POSITIONS_SCHEMA, ["source_file", "day"])
        self._replace("quarantine", rejected, files, QUARANTINE_SCHEMA, ["source_file"])

    def _replace(self, table: str, rows: DataFrame, files: DataFrame, schema: str, keys: list[str]) -> None:
        """Write the rows of some export files in one pass, in place of what is stored of these files.

        Only partitions that get a row are overwritten.  So each stored partition of the
        files gets an empty row, which readers leave out.
        """
        if exists(self._path(table)):
            old = self.spark.read.schema(schema).parquet(self._path(table)).select(*keys)
            empty = stored(old.join(files, _same_key(old, files, ["source_file"]), "left_semi").distinct())
            rows = rows.unionByName(empty, allowMissingColumns=True)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*keys).parquet(self._path(table)))

    def _touched_segments(self, touched: DataFrame, days: list) -> DataFrame:
        """Summaries of the touched (mmsi, unit) segments, from all positions of these days.

        In a struct NULL equals NULL, so the join is on plain keys and leaves the positions
        partitioned as the summaries need them: they are shuffled once.
        """
        track = F.struct("mmsi").alias("track")
        known = self.positions().filter(F.col("day").isin(days)).select(
            track, "ts", "latitude", "longitude", unit_of(F.col("ts"), self.unit_seconds).alias("unit"))
        rows = known.join(touched.select(track, "unit"), ["track", "unit"], "left_semi")
        fresh = segment_summaries(rows, ("track",), self.unit_seconds)
        return fresh.select("track.mmsi", *fresh.columns[1:], utc_day(F.col("first_ts")).alias("day"))

    def _refresh_segments(self, touched: DataFrame, days: list) -> None:
        fresh = self._touched_segments(touched, days)
        old = self.segments()
        if old is not None:
            kept = old.filter(F.col("day").isin(days))
            kept = kept.join(touched, _same_key(kept, touched, ["mmsi", "unit"]), "left_anti")
            fresh = kept.unionByName(fresh)
        fresh = fresh.checkpoint(eager=True)
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(self._path("segments")))

    def _refresh_totals(self, vessels: DataFrame) -> None:
        segs = self.segments()
        mine = segs.join(vessels, _same_key(segs, vessels, ["mmsi"]), "left_semi")
        fresh = vessel_totals(stitch_segments(mine))
        if exists(self._path("totals")):
            touched = [r.bucket for r in
                       vessels.select(_bucket(F.col("mmsi")).alias("bucket")).distinct().collect()]
            old = (self.spark.read.schema(TOTALS_SCHEMA).parquet(self._path("totals"))
                   .filter(F.col("bucket").isin(touched)).select("mmsi", "total_km"))
            fresh = old.join(vessels, _same_key(old, vessels, ["mmsi"]), "left_anti").unionByName(fresh)
        self._write_totals(fresh.checkpoint(eager=True))

    def _write_totals(self, totals: DataFrame) -> None:
        """Replace the buckets of these vessels; what is stored stays until all is written."""
        (totals.withColumn("bucket", _bucket(F.col("mmsi"))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket")
         .parquet(self._path("totals")))

    def apply(self, reports: DataFrame) -> list[str]:
        """Apply the export files in ``reports`` that were not applied yet.

        Returns the names of the files applied.  The distinct file names and days
        are collected to the driver; both are a handful per batch.
        """
        names = sorted(r.source_file for r in
                       reports.select("source_file").distinct().collect())
        todo = [n for n in names if n not in self.files_done()]
        if not todo:
            return []
        self.ingest(reports.filter(F.col("source_file").isin(todo)))
        new = self.positions().filter(F.col("source_file").isin(todo))
        unit = unit_of(F.col("ts"), self.unit_seconds)
        touched = new.select("mmsi", unit.alias("unit")).distinct().checkpoint(eager=True)
        days = [r.day for r in new.select("day").distinct().collect()]
        if days:
            self._refresh_segments(touched, days)
            self._refresh_totals(touched.select("mmsi").distinct())
        elif not exists(self._path("totals")):
            self._write_totals(self.spark.createDataFrame([], "mmsi string, total_km double"))
        (self.spark.createDataFrame([(n,) for n in todo], "source_file string")
         .write.mode("append").parquet(self._path("files_done")))
        return todo

    def apply_files_in_order(self, reports: DataFrame) -> list[str]:
        """Apply every export file of ``reports`` one at a time, in name order."""
        names = sorted(r.source_file for r in
                       reports.select("source_file").distinct().collect())
        applied = []
        for name in names:
            applied += self.apply(reports.filter(F.col("source_file") == name))
        return applied
