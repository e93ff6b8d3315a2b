import re

from tidemark.operators import reports as rp
from tidemark.operators import segments as sg
from tidemark.plans import images as P
from tidemark.plans import vessels as V


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_vessel_totals_shuffle_reports_once_without_python(spark, small):
    raw = spark.read.parquet(f"{small}/ais_reports.parquet")
    valid = rp.valid_reports(raw).select("mmsi", "ts", "latitude", "longitude")
    plan = _plan(sg.vessel_totals(sg.segment_totals(valid)))
    assert "EvalPython" not in plan and "MapInArrow" not in plan
    report_shuffles = re.findall(r"Exchange hashpartitioning\(mmsi#\d+, unit#\d+L?", plan)
    assert len(report_shuffles) == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
    assert "PushedFilters" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(V.longest_voyage(spark, small))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == sorted(
        ["report_time", "mmsi", "latitude", "longitude"])


def test_image_transforms_do_not_shuffle_by_key(spark, small):
    for df in (P.blurred(spark, small), P.binarised(spark, small), P.keypoint_counts(spark, small)):
        plan = _plan(df)
        assert "MapInArrow" in plan
        assert "hashpartitioning" not in plan
