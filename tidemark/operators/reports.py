"""Cleaning and quality checks on raw AIS position reports.

A raw report table has the export's columns (see :data:`AIS_COLUMNS`); only the
first five matter for tracks.  A report is *valid* when its time text parses and its
coordinates lie in range; everything else is quarantined with its reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions.time import report_epoch_seconds, utc_day, utc_hour_start

# Columns of a daily AIS export, in file order.
AIS_COLUMNS = ["report_time", "mobile_type", "mmsi", "latitude", "longitude", "nav_status",
               "sog", "cog", "heading", "ship_name", "ship_type", "destination", "source_file"]

# Daily export file names carry their day: ais_YYYYMMDD.csv
EXPORT_NAME_PATTERN = r"ais_([0-9]{8})\.csv$"


def position_in_range(lat: Column, lon: Column) -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180], bounds included.

    NULL and NaN fail (the result is false, never NULL); (0, 0) passes.
    """
    ok = (lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
          & ~F.isnan(lat) & ~F.isnan(lon))
    return F.coalesce(ok, F.lit(False))


def with_report_checks(reports: DataFrame, time_col: str = "report_time",
                       lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``ts`` (UTC epoch seconds or NULL), ``bad_time`` and ``bad_position``."""
    return (reports
            .withColumn("ts", report_epoch_seconds(F.col(time_col)))
            .withColumn("bad_time", F.col("ts").isNull())
            .withColumn("bad_position", ~position_in_range(F.col(lat), F.col(lon))))


def parse_report_times(reports: DataFrame) -> DataFrame:
    """``report_time`` and its UTC epoch second ``ts``, NULL where malformed."""
    return reports.select("report_time", report_epoch_seconds(F.col("report_time")).alias("ts"))


def valid_coordinates(reports: DataFrame) -> DataFrame:
    """Reports whose coordinates pass the range check; time is not checked."""
    return reports.filter(position_in_range(F.col("latitude"), F.col("longitude")))


def valid_reports(reports: DataFrame) -> DataFrame:
    """Reports with a parsable time and in-range coordinates, with ``ts`` added.

    The filter is plain column predicates, so the range part reaches the Parquet
    scan as pushed filters.
    """
    return (reports.withColumn("ts", report_epoch_seconds(F.col("report_time")))
            .filter(F.col("ts").isNotNull()
                    & position_in_range(F.col("latitude"), F.col("longitude"))))


def rejected_reports(reports: DataFrame) -> DataFrame:
    """The quarantine: every report that fails the time parse or the range check."""
    checked = with_report_checks(reports)
    return (checked.filter(F.col("bad_time") | F.col("bad_position"))
            .select("report_time", "mmsi", "latitude", "longitude", "source_file",
                    "bad_time", "bad_position"))


def export_day(source_file: Column) -> Column:
    """The date written in a daily export's file name, NULL if it has none."""
    digits = F.regexp_extract(source_file, EXPORT_NAME_PATTERN, 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def late_reports(reports: DataFrame) -> DataFrame:
    """Valid reports that arrived in a later day's export than the day they were made."""
    valid = valid_reports(reports)
    dated = valid.select("mmsi", "ts", "source_file",
                         utc_day(F.col("ts")).alias("report_day"),
                         export_day(F.col("source_file")).alias("file_day"))
    return (dated.filter(F.col("report_day") < F.col("file_day"))
            .withColumn("days_late", F.datediff("file_day", "report_day").cast("int")))


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Groups of reports identical in every column that occur at least twice.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.  A partial
    aggregate runs before the shuffle, so even one group holding a large share of
    the rows is combined map-side.
    """
    return (reports.groupBy(*AIS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def file_quality(reports: DataFrame) -> DataFrame:
    """Per daily export: rows, malformed times, bad positions, late rows and repeats."""
    checked = with_report_checks(reports)
    late = F.col("ts").isNotNull() & (utc_day(F.col("ts")) < export_day(F.col("source_file")))
    per_file = checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("bad_time")).alias("n_bad_time"),
        F.count_if(F.col("bad_position")).alias("n_bad_position"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"))
    repeats = (reports.groupBy(*AIS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
               .filter(F.col("copies") > 1)
               .groupBy("source_file").agg(F.sum(F.col("copies") - 1).alias("n_repeats")))
    return (per_file.join(repeats, per_file["source_file"].eqNullSafe(repeats["source_file"]), "left")
            .select(per_file["source_file"], "n_rows", "n_bad_time", "n_bad_position", "n_late",
                    F.coalesce(F.col("n_repeats"), F.lit(0)).cast("long").alias("n_repeats")))


def active_vessels_per_hour(reports: DataFrame, approximate: bool = False,
                            rsd: float = 0.01) -> DataFrame:
    """Distinct transmitters and valid reports per UTC hour.

    ``approximate`` swaps the exact distinct count for HyperLogLog++ with relative
    standard deviation ``rsd``, which needs no shuffle of the distinct ids.
    """
    valid = valid_reports(reports).withColumn("hour_start", utc_hour_start(F.col("ts")))
    distinct = (F.approx_count_distinct("mmsi", rsd) if approximate
                else F.count_distinct("mmsi"))
    return valid.groupBy("hour_start").agg(distinct.cast("long").alias("n_vessels"),
                                           F.count(F.lit(1)).alias("n_reports"))
