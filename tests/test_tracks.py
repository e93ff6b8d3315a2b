import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.geodesic import spherical_km_approx, with_geodesic_km
from tidemark.operators import reports as rp
from tidemark.operators import segments as sg
from tidemark.operators import tracks as tr
from tidemark.plans import vessels as V

# Known WGS-84 distances in km, including two nearly antipodal pairs.
KNOWN = [
    ((55, 10), (55, 10), 0.0),
    ((0, 0), (0, 1), 111.319491),
    ((0, 179.5), (0, -179.5), 111.319491),
    ((0, 0), (90, 0), 10001.965729),
    ((41.49008, -71.312796), (41.499498, -81.695391), 866.455433),
    ((-30, 0), (29.9, 179.8), 19989.832828),
    ((0, 0), (0, 180), 20003.931459),
]


def test_known_geodesic_distances(spark):
    rows = [(float(a[0]), float(a[1]), float(b[0]), float(b[1]), km) for a, b, km in KNOWN]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double, km double")
    out = with_geodesic_km(df, "lat1", "lon1", "lat2", "lon2", "got")
    out = with_geodesic_km(out, "lat2", "lon2", "lat1", "lon1", "back")
    out = out.withColumn("approx", spherical_km_approx(F.col("lat1"), F.col("lon1"),
                                                       F.col("lat2"), F.col("lon2")))
    for r in out.collect():
        assert abs(r.got - r.km) <= max(1e-6, 1e-7 * r.km)
        assert abs(r.back - r.got) <= 1e-9
        if r.km == 0:
            assert r.approx == 0
        else:
            assert abs(r.approx - r.km) / r.km <= 0.006


def test_approx_error_bound_random(spark):
    rng = np.random.default_rng(7)
    lat1 = rng.uniform(-89, 89, 400)
    lon1 = rng.uniform(-180, 180, 400)
    lat2 = np.clip(lat1 + rng.normal(0, 20, 400), -89.9, 89.9)
    lon2 = (lon1 + rng.normal(0, 60, 400) + 180) % 360 - 180
    rows = [tuple(map(float, r)) for r in zip(lat1, lon1, lat2, lon2)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = with_geodesic_km(df, "a", "b", "c", "d", "km").withColumn(
        "approx", spherical_km_approx(F.col("a"), F.col("b"), F.col("c"), F.col("d")))
    worst = out.select(F.max(F.abs(F.col("approx") - F.col("km")) / F.col("km"))).first()[0]
    assert worst <= 0.006


BASE = int(dt.datetime(2024, 5, 4, tzinfo=dt.timezone.utc).timestamp())


def _reports(spark, tracks):
    """Position reports made up for the test: (seconds, longitude) fixes on the equator."""
    rows = []
    for mmsi, fixes in tracks.items():
        for sec, lon in fixes:
            t = dt.datetime.fromtimestamp(BASE + sec, dt.timezone.utc).strftime("%d/%m/%Y %H:%M:%S")
            rows.append((t, mmsi, 0.0, float(lon)))
    return spark.createDataFrame(rows, "report_time string, mmsi string, latitude float, longitude float")


QUARTER = 27.829872  # 0.25 degrees of longitude on the equator, in km


def test_hand_worked_tracks(spark):
    tracks = {
        "steady": [(0, 0), (3600, 0.25), (7200, 0.5)],
        "spike": [(0, 0), (3600, 30), (7200, 0.25), (10800, 0.5)],
        "bridged": [(0, 0), (3600, 181), (7200, 0.25)],
        "same_second": [(0, 0.25), (0, 0), (3600, 0.5)],
        "too_fast": [(0, 0), (936, 0.25)],
        "allowed": [(0, 0), (937, 0.25)],
        "antimeridian": [(0, 179.875), (3600, -179.875)],
        "single": [(0, 0)],
        "none_valid": [(0, 181)],
    }
    expected = {"steady": 2 * QUARTER, "spike": QUARTER, "bridged": QUARTER,
                "same_second": QUARTER, "too_fast": 0.0, "allowed": QUARTER,
                "antimeridian": QUARTER, "single": 0.0}
    reports = _reports(spark, tracks)
    rowwise = {r.mmsi: r.total_km for r in tr.total_distance(tr.report_legs(reports)).collect()}
    valid = rp.valid_reports(reports).select("mmsi", "ts", "latitude", "longitude")
    segmented = {r.mmsi: r.total_km for r in sg.vessel_totals(sg.segment_totals(valid)).collect()}
    for got in (rowwise, segmented):
        assert set(got) == set(expected)
        for k, v in expected.items():
            assert got[k] == pytest.approx(v, abs=2e-5), k
    best = tr.longest(tr.total_distance(tr.report_legs(reports))).collect()
    assert [r.mmsi for r in best] == ["steady"]


def test_empty_input_gives_empty_winner(spark):
    reports = _reports(spark, {"x": [(0, 181)]})
    assert tr.longest(tr.total_distance(tr.report_legs(reports))).collect() == []


def test_leg_statuses(spark):
    reports = _reports(spark, {"v": [(0, 0), (0, 0.25), (100, 0.5), (3700, 0.75)]})
    legs = tr.report_legs(reports).orderBy("ts", "longitude").collect()
    assert [r.status for r in legs] == ["first", "zero_dt", "too_fast", "ok"]
    assert legs[0].prev_ts is None and legs[0].raw_km is None and legs[0].dt_s is None
    assert legs[1].distance_km == 0.0 and legs[2].distance_km == 0.0
    assert legs[3].distance_km == pytest.approx(QUARTER, abs=1e-5)


def _brute_force_pairs(valid_pdf):
    v = valid_pdf.sort_values(["mmsi", "ts", "latitude", "longitude"], kind="mergesort")
    g = v.assign(k=v["mmsi"].fillna("\0null")).groupby("k", sort=False)
    return v.assign(prev_ts=g["ts"].shift(), prev_latitude=g["latitude"].shift(),
                    prev_longitude=g["longitude"].shift())


@pytest.mark.parametrize("table", ["small", "odd"])
@pytest.mark.parametrize("bucket", [60, 3600])
def test_pairing_matches_brute_force(spark, request, table, bucket):
    raw = V.read_reports(spark, request.getfixturevalue(table))
    valid = rp.valid_reports(raw).select("mmsi", "ts", "latitude", "longitude")
    cols = ["mmsi", "ts", "latitude", "longitude", "prev_ts", "prev_latitude", "prev_longitude"]
    got = tr.previous_fix(valid, bucket_seconds=bucket).toPandas()[cols]
    want = _brute_force_pairs(valid.toPandas())[cols]

    def key(df):
        return sorted(tuple("N" if v is None or v != v else repr(float(v)) if isinstance(v, float)
                            else str(v) for v in row)
                      for row in df.astype(object).itertuples(index=False, name=None))
    assert key(got) == key(want)


def test_segment_totals_equal_rowwise(spark, odd):
    raw = V.read_reports(spark, odd)
    rowwise = tr.total_distance(tr.report_legs(raw)).withColumnRenamed("total_km", "a")
    valid = rp.valid_reports(raw).select("mmsi", "ts", "latitude", "longitude")
    seg = sg.vessel_totals(sg.segment_totals(valid)).withColumnRenamed("total_km", "b")
    joined = rowwise.join(seg, rowwise["mmsi"].eqNullSafe(seg["mmsi"]), "full")
    stats = joined.select(F.count(F.lit(1)).alias("n"),
                          F.count_if(F.col("a").isNull() | F.col("b").isNull()).alias("missing"),
                          F.max(F.abs(F.col("a") - F.col("b"))).alias("diff")).first()
    assert stats.missing == 0 and stats.diff < 1e-6
    assert stats.n == valid.select("mmsi").distinct().count()


def test_status_counts_and_periods(spark, odd):
    counts = {r.status: r.n for r in V.status_counts(spark, odd).collect()}
    assert set(counts) == {"first", "zero_dt", "too_fast", "ok"}
    valid = rp.valid_reports(V.read_reports(spark, odd))
    assert sum(counts.values()) == valid.count()
    assert counts["first"] == valid.select("mmsi").distinct().count()
    totals = {r.mmsi: r.total_km for r in V.vessel_totals(spark, odd).collect()}
    for period in (V.daily_distance, V.hourly_distance):
        summed = {}
        for r in period(spark, odd).collect():
            summed[r.mmsi] = summed.get(r.mmsi, 0.0) + r.total_km
        assert summed.keys() == totals.keys()
        assert all(abs(summed[k] - totals[k]) < 1e-6 for k in totals)


def test_top_k_and_per_type(spark, small):
    totals = sorted(((r.total_km, r.mmsi) for r in V.vessel_totals(spark, small).collect()),
                    key=lambda t: (-t[0], t[1] is None, t[1] or ""))
    top = V.top_vessels(spark, small).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert [(r.total_km, r.mmsi) for r in top] == totals[:10]
    assert V.longest_voyage(spark, small).collect()[0].mmsi == top[0].mmsi
    per_type = V.longest_voyage_per_type(spark, small).collect()
    assert len({r.mobile_type for r in per_type}) == len(per_type)


def test_gap_report_matches_brute_force(spark, odd):
    valid = rp.valid_reports(V.read_reports(spark, odd)).select("mmsi", "ts").toPandas()
    valid = valid.assign(k=valid["mmsi"].fillna("\0null")).sort_values(["k", "ts"])
    want = {}
    for k, g in valid.groupby("k"):
        if len(g) < 2:
            continue
        gaps = g["ts"].diff().dropna()
        want[None if k == "\0null" else k] = (len(g), int(gaps.max()), int((gaps > 3600).sum()))
    got = {r.mmsi: (r.n_reports, r.longest_gap_s, r.long_gaps)
           for r in V.gap_report(spark, odd).collect()}
    assert got == want


def test_legs_can_be_filtered_by_what_the_distance_decides(spark, small):
    legs = V.classified_legs(spark, small)
    want = sorted((r.mmsi or "", r.ts, r.status) for r in legs.collect() if r.status == "too_fast")
    got = legs.filter("status = 'too_fast'").collect()
    assert want and sorted((r.mmsi or "", r.ts, r.status) for r in got) == want


def test_leg_speeds_equal_plain_arithmetic(spark, odd):
    """Speeds of every leg from its stored distance, with legs of no duration among them."""
    legs = V.leg_distances(spark, odd).filter("prev_ts IS NOT NULL").collect()
    want = sorted((r.mmsi or "", r.ts, r.prev_ts, r.ts - r.prev_ts,
                   -1.0 if r.ts == r.prev_ts else r.raw_km / (r.ts - r.prev_ts) * 3600) for r in legs)
    got = sorted((r.mmsi or "", r.ts, r.prev_ts, r.dt_s, -1.0 if r.speed_kmh is None else r.speed_kmh)
                 for r in V.leg_speeds(spark, odd).collect())
    assert [g[:4] for g in got] == [w[:4] for w in want] and any(w[3] == 0 for w in want)
    assert all(abs(g[4] - w[4]) <= 1e-9 * max(1, w[4]) for g, w in zip(got, want))
    assert all(dt >= 0 for *_, dt, _ in got)
    # Known: a quarter degree on the equator in half an hour.
    known = V.tr.previous_fix(rp.valid_reports(_reports(spark, {"1": [(0, 0), (1800, 0.25), (1800, 0.25)]})))
    speeds = tr.with_leg_speed(tr.with_leg_distance(known.filter("prev_ts IS NOT NULL"))).select("dt_s", "speed_kmh").collect()
    by_duration = {r.dt_s: r.speed_kmh for r in speeds}
    assert by_duration == {0: None, 1800: pytest.approx(2 * QUARTER, abs=1e-4)}


def test_vessel_reports_equal_sums_of_legs(spark, odd):
    legs, rejected = defaultdict(list), Counter()
    for r in V.classified_legs(spark, odd).collect():
        legs[r.mmsi].append(r)
    for r in V.quarantine(spark, odd).collect():
        rejected[r.mmsi] += 1

    def km(rows):
        return pytest.approx(sum(r.distance_km for r in rows), rel=1e-9, abs=1e-9)

    got = {r.mmsi: r for r in V.track_summary(spark, odd).collect()}
    assert got.keys() == legs.keys() and len(got) > 5
    for mmsi, rows in legs.items():
        status, row = Counter(r.status for r in rows), got[mmsi]
        assert (row.n_reports, row.n_invalid, row.first_ts, row.last_ts, row.ok_legs, row.rejected_legs) == (
            len(rows), rejected[mmsi], min(r.ts for r in rows), max(r.ts for r in rows), status["ok"],
            status["zero_dt"] + status["too_fast"])
        assert row.total_km == km(rows)

    jumps = {r.mmsi: r for r in V.jump_report(spark, odd).collect()}
    assert jumps.keys() == {m for m, rows in legs.items() if any(r.status == "too_fast" for r in rows)} != set()
    for mmsi, row in jumps.items():
        status = Counter(r.status for r in legs[mmsi])
        assert (row.too_fast_legs, row.zero_dt_legs) == (status["too_fast"], status["zero_dt"])
        assert row.raw_total_km == pytest.approx(sum(r.raw_km or 0 for r in legs[mmsi]), rel=1e-6)
        assert row.total_km == km(legs[mmsi])


def test_the_jvm_compiles_the_generated_distance_code(spark):
    rows = spark.range(1).select(*[F.rand().cast("float").alias(c) for c in ("a", "b", "c", "d")],
                                 *[F.rand().alias(f"other{n}") for n in range(12)])
    stages = with_geodesic_km(rows, "a", "b", "c", "d", "km")._jdf.queryExecution().debug().codegenToSeq()
    sizes = [stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size())]
    assert sizes and max(sizes) <= 8000  # the JVM only interprets larger methods
