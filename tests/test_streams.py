"""Streams that stop and go on later give what one batch over all files gives."""

from pyspark.sql import functions as F

from tidemark.operators.reports import valid_reports
from tidemark.plans import vessels as V
from tidemark.session import job_folder
from tidemark.sources.ais import AIS_CSV_SCHEMA, read_ais_csv, write_daily_csv
from tidemark.streaming import ais_streams
from tidemark.streaming.track_store import TrackStore


def test_totals_stream_goes_on_after_a_stop(spark, small):
    root = job_folder(spark, "test-totals-stream")
    reports = V.read_reports(spark, small)
    names = sorted(r.source_file for r in reports.select("source_file").distinct().collect())
    store = TrackStore(spark, f"{root}/store")
    for part in (names[:1], names[1:], []):  # the last run finds nothing new
        for name in part:
            reports.filter(F.col("source_file") == name).coalesce(1).write.parquet(f"{root}/landing/{name}")
        ais_streams.totals_stream(spark, f"{root}/landing/*", reports.schema, store, f"{root}/checkpoint")
    want = {r.mmsi: r.total_km for r in V.vessel_totals(spark, small).collect()}
    got = {r.mmsi: r.total_km for r in store.totals().collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 for k in want)
    assert store.positions().count() == V.in_range_reports(spark, small).count()


def test_ingest_stream_stores_every_report(spark, odd):
    root = job_folder(spark, "test-ingest-stream")
    reports = V.read_reports(spark, odd)
    for name in sorted(r.source_file for r in reports.select("source_file").distinct().collect()):
        reports.filter(F.col("source_file") == name).coalesce(1).write.parquet(f"{root}/daily/{name}")
    store = ais_streams.ingest_stream(spark, f"{root}/daily/*", reports.schema, TrackStore(spark, f"{root}/store"),
                                      f"{root}/checkpoint")
    columns = ["mmsi", "ts", "latitude", "longitude", "mobile_type", "source_file"]
    want = valid_reports(reports).select(*columns)
    assert sorted(map(repr, store.positions().select(*columns).collect())) == sorted(map(repr, want.collect()))
    assert store.quarantine().count() == reports.count() - want.count() > 0


def test_exports_may_land_in_several_files(spark):
    root = job_folder(spark, "test-parts-stream")
    rows = [(f"04/05/2024 10:00:{k:02}" if k % 5 else "no time", "Class A", str(k % 4), 55.0, 10.0 + k / 1000, name)
            for name in ("ais_20240504.csv", "ais_20240505.csv") for k in range(30)]
    reports = spark.createDataFrame(rows, "report_time string, mobile_type string, mmsi string, latitude float, "
                                          "longitude float, source_file string")
    store = TrackStore(spark, f"{root}/store")
    for name in ("ais_20240504.csv", "ais_20240505.csv"):
        reports.filter(F.col("source_file") == name).repartition(3).write.parquet(f"{root}/daily/{name}")
        ais_streams.ingest_stream(spark, f"{root}/daily/*", reports.schema, store, f"{root}/checkpoint", files_per_batch=None)
    assert (store.positions().count(), store.quarantine().count()) == (48, 12)


def test_csv_exports_read_back_as_written(spark, odd):
    folder = job_folder(spark, "test-csv")
    reports = V.read_reports(spark, odd)
    write_daily_csv(reports, folder)
    columns = [F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)  # CSV has no empty text beside NULL
               if f.dataType.typeName() == "string" else F.col(f.name) for f in AIS_CSV_SCHEMA]
    want, got = reports.select(columns), read_ais_csv(spark, folder).select(columns)
    text = lambda df: sorted(repr(tuple(r)) for r in df.collect())
    assert text(got) == text(want)


def test_csv_text_may_hold_line_breaks(spark, small):
    # Made up for the test: line breaks, quotes and separators inside the text fields.
    folder = job_folder(spark, "test-csv-lines")
    texts = ["two\nlines", "two\rlines", "two\r\nlines", 'a "quoted", name\n', "\n", "plain"]
    reports = V.read_reports(spark, small).limit(1).drop("ship_name", "mmsi").crossJoin(
        spark.createDataFrame([(t, f"00{n}\n") for n, t in enumerate(texts)], "ship_name string, mmsi string"))
    columns = V.read_reports(spark, small).columns
    write_daily_csv(reports.select(*columns), folder)
    assert sorted(r.mmsi for r in read_ais_csv(spark, folder).collect()) == [f"00{n}\n" for n in range(len(texts))]


def test_exports_without_line_breaks_can_be_split(spark, small):
    folder = job_folder(spark, "test-csv-splits")
    write_daily_csv(V.read_reports(spark, small), folder)
    whole, split = read_ais_csv(spark, folder), read_ais_csv(spark, folder, line_breaks=False)
    assert sorted(map(repr, whole.collect())) == sorted(map(repr, split.collect()))


def test_many_tasks_write_and_read_one_export(spark):
    # Made up for the test: text with quotes, separators, a backslash and a carriage return, but no line break.
    texts = ['M/S "B", C', None, "D\\E", " F ", "G\r, H"]
    rows = [("04/05/2024 10:00:00", texts[k % 5], f"{k:09}", 55.0, k / 1000, texts[k % 4], f"ais_2024050{4 + k % 2}.csv")
            for k in range(3000)]
    reports = spark.createDataFrame(rows, "report_time string, mobile_type string, mmsi string, latitude float, "
                                          "longitude float, ship_name string, source_file string").repartition(7)
    folder = job_folder(spark, "test-csv-tasks")
    for _ in range(2):  # writing again replaces the exports
        write_daily_csv(reports, folder)
    lines = spark.read.option("recursiveFileLookup", True).text(folder)
    assert len(lines.inputFiles()) == 2 and lines.filter(F.col("value").startswith("report_time,")).count() == 2
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        got = read_ais_csv(spark, folder)
        assert got.rdd.getNumPartitions() > 4
        whole = read_ais_csv(spark, folder, line_breaks=True)
        want = sorted(map(repr, reports.select(got.columns).collect()))
        assert sorted(map(repr, got.collect())) == want == sorted(map(repr, whole.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
