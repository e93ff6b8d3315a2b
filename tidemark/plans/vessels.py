"""Vessel-track jobs over a stored ``ais_reports`` table.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected.  The operators they chain are in
:mod:`tidemark.operators.reports` and :mod:`tidemark.operators.tracks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import reports as rp
from tidemark.operators import segments as sg
from tidemark.operators import tracks as tr


def read_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw AIS report table stored as Parquet in ``tables_dir``, split as its files are."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/ais_reports.parquet")


def _legs(spark: SparkSession, tables_dir: str, keys=("mmsi",)) -> DataFrame:
    return tr.report_legs(read_reports(spark, tables_dir), keys)


def _segments(spark: SparkSession, tables_dir: str, keys=("mmsi",)) -> DataFrame:
    cols = list(dict.fromkeys([*keys, "ts", "latitude", "longitude"]))
    valid = rp.valid_reports(read_reports(spark, tables_dir)).select(*cols)
    return sg.segment_totals(valid, keys)


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's time text and its UTC epoch second (NULL when malformed)."""
    return rp.parse_report_times(read_reports(spark, tables_dir))


def in_range_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose coordinates are in range; first five columns."""
    return rp.valid_coordinates(read_reports(spark, tables_dir)).select(*rp.AIS_COLUMNS[:5])


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports failing the time parse or the range check, with the reasons."""
    return rp.rejected_reports(read_reports(spark, tables_dir))


def previous_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid report paired with its vessel's previous valid report."""
    valid = rp.valid_reports(read_reports(spark, tables_dir)).select(
        "mmsi", "ts", "latitude", "longitude")
    return tr.previous_fix(valid).select("mmsi", "ts", "latitude", "longitude", "prev_ts",
                                         "prev_latitude", "prev_longitude")


def leg_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ellipsoidal km of every leg between consecutive valid reports."""
    valid = rp.valid_reports(read_reports(spark, tables_dir)).select(
        "mmsi", "ts", "latitude", "longitude")
    legs = tr.previous_fix(valid).filter(F.col("prev_ts").isNotNull())
    return tr.with_leg_distance(legs).select(
        "mmsi", "ts", "prev_ts", "latitude", "longitude", "prev_latitude", "prev_longitude",
        "raw_km")


def leg_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elapsed seconds and implied km/h of every leg."""
    valid = rp.valid_reports(read_reports(spark, tables_dir)).select(
        "mmsi", "ts", "latitude", "longitude")
    legs = tr.previous_fix(valid).filter(F.col("prev_ts").isNotNull())
    return (tr.with_leg_speed(tr.with_leg_distance(legs))
            .select("mmsi", "ts", "prev_ts", "dt_s", "speed_kmh"))


def spherical_leg_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lambert's approximate km of every leg, for fast screening."""
    valid = rp.valid_reports(read_reports(spark, tables_dir)).select(
        "mmsi", "ts", "latitude", "longitude")
    legs = tr.previous_fix(valid).filter(F.col("prev_ts").isNotNull())
    return tr.with_spherical_approx(legs).select(
        "mmsi", "ts", "prev_ts", "latitude", "longitude", "prev_latitude", "prev_longitude",
        "approx_km")


def classified_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid report as a leg with its status and plausible distance."""
    return _legs(spark, tables_dir).select(
        "mmsi", "ts", "latitude", "longitude", "prev_ts", "dt_s", "raw_km", "status",
        "distance_km")


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many legs fall into each plausibility status."""
    return sg.status_counts(_segments(spark, tables_dir))


def vessel_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plausible km travelled per vessel."""
    return sg.vessel_totals(_segments(spark, tables_dir))


def longest_voyage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vessel that travelled farthest, ignoring physically impossible jumps."""
    return tr.longest(sg.vessel_totals(_segments(spark, tables_dir)))


def top_vessels(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` vessels with the most plausible km, ranked."""
    return tr.top_k_vessels(sg.vessel_totals(_segments(spark, tables_dir)), k)


def longest_voyage_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Farthest-travelling transmitter per kind of transmitter (``mobile_type``)."""
    keys = ("mobile_type", "mmsi")
    totals = sg.vessel_totals(_segments(spark, tables_dir, keys), keys)
    return tr.longest_per_group(totals, "mobile_type")


def daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plausible km and valid reports per vessel and UTC day."""
    return sg.period_totals(_segments(spark, tables_dir), "day").select(
        "mmsi", "day", "total_km", "n_reports")


def hourly_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plausible km and valid reports per vessel and UTC hour."""
    return sg.period_totals(_segments(spark, tables_dir), "hour").select(
        "mmsi", "hour_start", "total_km", "n_reports")


def jump_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessels with impossible jumps and how much distance the limit removed."""
    return sg.jump_report(_segments(spark, tables_dir))


def track_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per vessel."""
    reports = read_reports(spark, tables_dir)
    valid = rp.valid_reports(reports).select("mmsi", "ts", "latitude", "longitude")
    invalid = (rp.with_report_checks(reports.select("report_time", "mmsi", "latitude", "longitude"))
               .filter(F.col("bad_time") | F.col("bad_position"))
               .groupBy("mmsi").agg(F.count(F.lit(1)).alias("n_invalid")))
    return sg.track_summary(sg.segment_totals(valid), invalid)


def file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily export: malformed, out-of-range, late and repeated rows."""
    return rp.file_quality(read_reports(spark, tables_dir))


def duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports received more than once, identical in every column."""
    return rp.duplicate_reports(read_reports(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reports that arrived in a later day's export."""
    return rp.late_reports(read_reports(spark, tables_dir))


def active_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct transmitters and valid reports per UTC hour."""
    return rp.active_vessels_per_hour(read_reports(spark, tables_dir))


def active_vessels_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`active_vessels` with a HyperLogLog++ distinct count."""
    return rp.active_vessels_per_hour(read_reports(spark, tables_dir), approximate=True)


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel: its longest silence between valid reports and silences over an hour."""
    valid = rp.valid_reports(read_reports(spark, tables_dir)).select("mmsi", "ts")
    return sg.gap_report(valid).select("mmsi", "n_reports", "longest_gap_s", "long_gaps")
