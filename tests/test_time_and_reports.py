import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.functions.time import report_epoch_seconds
from tidemark.operators import reports as rp
from tidemark.plans import vessels as V
from tidemark.plans.sql import statement


@pytest.mark.parametrize("text,expected", [
    ("04/05/2024 00:00:01", 1714780801),
    ("05/05/2024 23:59:59", 1714953599),
    ("29/02/2024 12:00:00", 1709208000),
    ("04/05/2024 00:00:01 ", None),
    ("2024-05-04T00:00:01", None),
    ("32/05/2024 10:00:00", None),
    ("31/04/2024 10:00:00", None),
    ("29/02/2023 10:00:00", None),
    ("04/05/2024 24:00:00", None),
    ("04/05/2024 10:60:00", None),
    ("04-05-2024 10:00:00", None),
    ("04/05/2024", None),
    ("4/05/2024 10:00:00", None),
    ("", None),
    (None, None),
])
def test_report_time_parse(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(report_epoch_seconds(F.col("t")).alias("ts")).first().ts == expected


def test_parse_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("04/05/2024 00:00:01",)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(report_epoch_seconds(F.col("t")).alias("ts")).first().ts == 1714780801
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_position_range(spark):
    rows = [(0.0, 0.0, True), (90.0, 180.0, True), (-90.0, -180.0, True), (91.0, 0.0, False),
            (0.0, 181.0, False), (None, 0.0, False), (float("nan"), 0.0, False),
            (0.0, float("nan"), False)]
    df = spark.createDataFrame(rows, "lat float, lon float, ok boolean")
    got = df.select((rp.position_in_range(F.col("lat"), F.col("lon")) == F.col("ok")).alias("same"))
    assert all(r.same for r in got.collect())


def _duck(sf_dir, sql):
    con = duckdb.connect()
    for t in ("ais_reports", "image_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con.execute(sql).df()


def _norm(value):
    if value is None or (isinstance(value, float) and math.isnan(value)) or value is pd.NA:
        return "NULL"
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    if hasattr(value, "isoformat"):
        stamp = pd.Timestamp(value)
        if stamp.tzinfo is not None:
            stamp = stamp.tz_convert("UTC").tz_localize(None)
        return stamp.strftime("%Y-%m-%d %H:%M:%S")
    return str(value)


def _rows(pdf, cols):
    return sorted(tuple(_norm(v) for v in row) for row in pdf[cols].astype(object).itertuples(
        index=False, name=None))


def _same_multiset(spark_df, duck_df, cols):
    assert _rows(spark_df.toPandas(), cols) == _rows(duck_df, cols)


@pytest.mark.parametrize("table", ["small", "odd"])
def test_report_queries_match_sql(spark, request, table):
    sf = request.getfixturevalue(table)
    cases = [
        (V.parse_timestamps, "report_times", ["report_time", "ts"]),
        (V.in_range_reports, "valid_coordinates",
         ["report_time", "mobile_type", "mmsi", "latitude", "longitude"]),
        (V.quarantine, "rejected_reports",
         ["report_time", "mmsi", "latitude", "longitude", "source_file", "bad_time",
          "bad_position"]),
        (V.duplicates, "duplicate_reports", ["report_time", "mmsi", "source_file", "copies"]),
        (V.late_arrivals, "late_reports",
         ["mmsi", "ts", "source_file", "report_day", "file_day", "days_late"]),
        (V.file_quality, "file_quality",
         ["source_file", "n_rows", "n_bad_time", "n_bad_position", "n_late", "n_repeats"]),
        (V.active_vessels, "active_vessels_per_hour", ["n_vessels", "n_reports"]),
    ]
    for query, sql, cols in cases:
        _same_multiset(query(spark, sf), _duck(sf, statement(sql)), cols)


def test_valid_and_rejected_partition_the_input(spark, odd):
    raw = V.read_reports(spark, odd)
    valid = rp.valid_reports(raw).count()
    rejected = rp.rejected_reports(raw).count()
    assert valid + rejected == raw.count()


def test_active_vessels_approx_close(spark, small):
    exact = {r.hour_start: r for r in V.active_vessels(spark, small).collect()}
    approx = {r.hour_start: r for r in V.active_vessels_approx(spark, small).collect()}
    assert exact.keys() == approx.keys()
    for h, e in exact.items():
        a = approx[h]
        assert a.n_reports == e.n_reports
        assert abs(a.n_vessels - e.n_vessels) <= max(2, 0.25 * e.n_vessels)


def test_a_line_break_after_the_time_is_malformed(spark):
    from tidemark.functions.time import report_epoch_seconds

    texts = spark.createDataFrame([("04/05/2024 00:00:01\n",), ("04/05/2024 00:00:01",)], "t string")
    got = [r.s for r in texts.select(report_epoch_seconds(F.col("t")).alias("s")).collect()]
    assert got[0] is None and got[1] == 1714780801
