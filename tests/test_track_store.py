import pytest
from pyspark.sql import functions as F

from tidemark.plans import vessels as V
from tidemark.session import job_folder
from tidemark.streaming.track_store import TrackStore


def _by_key(df, key, val):
    return {getattr(r, key): getattr(r, val) for r in df.collect()}


def test_incremental_equals_batch_and_reruns_change_nothing(spark, small):
    reports = V.read_reports(spark, small)
    store = TrackStore(spark, job_folder(spark, "test-store"))
    applied = store.apply_files_in_order(reports)
    assert applied == sorted(r.source_file for r in reports.select("source_file").distinct().collect())
    want = _by_key(V.vessel_totals(spark, small), "mmsi", "total_km")
    got = _by_key(store.totals(), "mmsi", "total_km")
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)
    assert store.apply_files_in_order(reports) == []
    assert _by_key(store.totals(), "mmsi", "total_km") == got
    hourly = {(r.mmsi, r.hour_start): r.total_km for r in V.hourly_distance(spark, small).collect()}
    stored = {(r.mmsi, r.hour_start): r.total_km for r in store.period_totals("hour").collect()}
    assert hourly.keys() == stored.keys()
    assert all(abs(hourly[k] - stored[k]) < 1e-6 for k in hourly)


def test_positions_and_quarantine_cover_input(spark, small):
    reports = V.read_reports(spark, small)
    store = TrackStore(spark, job_folder(spark, "test-ingest"))
    store.ingest(reports)
    store.ingest(reports.filter(F.col("source_file") == "ais_20240505.csv"))
    positions, quarantine = store.positions(), store.quarantine()
    assert positions.count() + quarantine.count() == reports.count()
    late = positions.filter(F.col("day") < F.to_date(F.regexp_extract("source_file", r"(\d{8})", 1),
                                                    "yyyyMMdd"))
    assert late.count() == V.late_arrivals(spark, small).count()


def test_loading_a_corrected_file_replaces_all_of_it(spark, small):
    name = "ais_20240504.csv"
    reports = V.read_reports(spark, small).filter(F.col("source_file") == name)
    store = TrackStore(spark, job_folder(spark, "test-reload"))
    store.ingest(reports)
    assert store.quarantine().count() > 0
    good = store.positions().filter(F.col("day") == "2024-05-04").limit(5).count()
    corrected = spark.createDataFrame(
        [("05/05/2024 00:00:01", "219000001", 55.0, 11.0, "Class A", name)] * good,
        "report_time string, mmsi string, latitude float, longitude float, mobile_type string, source_file string")
    store.ingest(corrected)
    assert store.positions().count() == good and store.quarantine().count() == 0


def test_totals_outlive_a_failed_write(spark):
    store = TrackStore(spark, job_folder(spark, "test-stop"))
    store._write_totals(spark.createDataFrame([("1", 2.0), ("2", 3.0)], "mmsi string, total_km double"))
    broken = spark.createDataFrame([("1", 9.0), ("2", 9.0)], "mmsi string, total_km double").withColumn(
        "total_km", F.when(F.col("mmsi") == "2", F.raise_error(F.lit("stopped")).cast("double"))
        .otherwise(F.col("total_km")))
    with pytest.raises(Exception, match="stopped"):
        store._write_totals(broken)
    assert _by_key(store.totals(), "mmsi", "total_km") == {"1": 2.0, "2": 3.0}


def test_positions_are_shuffled_once_for_their_segments(spark):
    # Made up for the test: one vessel with an id and one without, in two hours.
    reports = spark.createDataFrame(
        [(f"04/05/2024 1{k % 2}:00:0{k}", "Class A", [None, "219000001"][k // 5], 55.0, 11.0 + k / 10000, "ais_20240504.csv")
         for k in range(10)],
        "report_time string, mobile_type string, mmsi string, latitude float, longitude float, source_file string")
    store = TrackStore(spark, job_folder(spark, "test-shuffle"))
    store.ingest(reports)
    touched = spark.createDataFrame([(None, 476338), ("219000001", 476339)], "mmsi string, unit long")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = store._touched_segments(touched, [r.day for r in store.positions().select("day").distinct().collect()])
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2  # the positions and the touched segments
        assert {(r.mmsi, r.unit, r.n_reports) for r in fresh.collect()} == {(None, 476338, 3), ("219000001", 476339, 3)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
