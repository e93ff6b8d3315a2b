"""Batch loads into a :class:`~tidemark.streaming.track_store.TrackStore`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.vessels import read_reports
from tidemark.session import job_folder
from tidemark.streaming.track_store import TrackStore


def ingest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all exports into a positions table by UTC day, with a quarantine."""
    store = TrackStore(spark, job_folder(spark, "positions"))
    store.ingest(read_reports(spark, tables_dir))
    return store.positions()


def totals_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the exports into a per-vessel totals table one file at a time, in name order."""
    store = TrackStore(spark, job_folder(spark, "vessel_totals"))
    reports = read_reports(spark, tables_dir)
    store.apply_files_in_order(reports)
    store.apply_files_in_order(reports)
    return store.totals()
