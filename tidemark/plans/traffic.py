"""Sea-traffic reports over a stored ``ais_reports`` table.

Each function takes a session and the folder holding the tables and returns a
DataFrame; the operators are in :mod:`tidemark.operators.traffic`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import traffic
from tidemark.operators.areas import visits
from tidemark.operators.tracks import report_legs
from tidemark.plans.vessels import read_reports


def vessel_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ship register: names and types to put to the ids of other reports."""
    return traffic.ship_register(read_reports(spark, tables_dir))


def speed_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed quantiles per vessel; a speed that never varies betrays a stuck receiver."""
    return traffic.speed_profile(report_legs(read_reports(spark, tables_dir)))


def vessel_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The voyage log: start, end and distance of every trip between stops."""
    return traffic.trips(report_legs(read_reports(spark, tables_dir)))


def density_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many ships pass each small cell of the sea and how far they sail there."""
    return traffic.traffic_density(traffic.ship_legs(read_reports(spark, tables_dir)))


def stop_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harbours and anchorages found from where ships lie still."""
    return traffic.stop_areas(traffic.ship_legs(read_reports(spark, tables_dir)))


def vessel_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of ships that came within a kilometre of each other."""
    return traffic.encounters(traffic.ship_legs(read_reports(spark, tables_dir)))


def fleet_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every ship was at each full ten minutes, to replay traffic."""
    return traffic.snapshots(traffic.ship_legs(read_reports(spark, tables_dir)))


def status_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ships were doing, also those that send no navigational status."""
    return traffic.infer_status(read_reports(spark, tables_dir)).select(
        "mmsi", "ts", "latitude", "longitude", "nav_status", "predicted_status")


def area_visits(spark: SparkSession, tables_dir: str, areas: DataFrame) -> DataFrame:
    """Which ship was inside which marked area, from when to when."""
    fixes = traffic.ship_legs(read_reports(spark, tables_dir)).select("mmsi", "ts", "latitude", "longitude")
    return visits(fixes, areas)
