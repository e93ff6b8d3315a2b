"""Sea-traffic operators against plain Python over the same legs."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions import raster
from tidemark.functions.geodesic import with_geodesic_km
from tidemark.operators import traffic
from tidemark.operators.areas import within_areas
from tidemark.plans import traffic as plans
from tidemark.plans import vessels

LEG = ("mmsi string, ts long, prev_ts long, latitude float, longitude float, prev_latitude float, "
       "prev_longitude float, dt_s long, speed_kmh double, distance_km float, status string")


@pytest.fixture(scope="module")
def legs(spark, small):
    found = vessels.tr.report_legs(vessels.read_reports(spark, small)).where("status = 'ok'")
    return [r.asDict() for r in found.collect()]


@pytest.fixture(scope="module")
def legs_of_ships(spark, small, legs):
    kinds = defaultdict(set)
    for row in vessels.read_reports(spark, small).select("mmsi", "mobile_type").distinct().collect():
        kinds[row.mmsi].add(row.mobile_type)
    return [leg for leg in legs if leg["mmsi"] is not None and kinds[leg["mmsi"]] <= {"Class A", "Class B"}]


def _by_vessel(legs):
    grouped = defaultdict(list)
    for leg in sorted(legs, key=lambda leg: leg["ts"]):
        grouped[leg["mmsi"]].append(leg)
    return grouped


def _cell(leg):
    return math.floor(leg["latitude"] * 64), math.floor(leg["longitude"] * 64)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_register_takes_most_frequent_values(spark, request, folder):
    tables = request.getfixturevalue(folder)
    counts = defaultdict(lambda: (Counter(), Counter(), Counter()))
    for row in vessels.read_reports(spark, tables).where("mmsi is not null").collect():
        name = (row.ship_name or "").strip(" @").upper() or None
        for counter, value in zip(counts[row.mmsi], (name, row.ship_type, row.mobile_type)):
            counter.update([value] if value is not None else [])
    expected = {mmsi: (*[min(c, key=lambda v: (-c[v], v), default=None) for c in found], len(found[0]))
                for mmsi, found in counts.items()}
    assert {r[0]: tuple(r[1:]) for r in plans.vessel_register(spark, tables).collect()} == expected


def test_speed_quantiles_are_speeds_that_occur(spark, small, legs):
    got = {r.mmsi: r for r in plans.speed_profiles(spark, small).collect()}
    vessels_legs = _by_vessel(legs)
    assert got.keys() == vessels_legs.keys()
    for mmsi, own in vessels_legs.items():
        speeds = sorted(leg["speed_kmh"] for leg in own)
        places = [0, *[-(-p * len(speeds) // 100) - 1 for p in traffic.SPEED_PERCENTS], -1]
        assert got[mmsi].n_legs == len(speeds)
        assert list(got[mmsi][2:]) == pytest.approx([speeds[k] for k in places])


def test_trips_are_parted_by_pauses(spark, small, legs):
    expected = {}
    for mmsi, own in _by_vessel(legs).items():
        trips = []
        for leg in own:
            if leg["speed_kmh"] >= 5:
                if not trips or leg["prev_ts"] - trips[-1][-1]["ts"] >= 3600:
                    trips.append([])
                trips[-1].append(leg)
        for trip in trips:
            km = sum(leg["distance_km"] for leg in trip)
            if km >= 1:
                first, last = trip[0], trip[-1]
                expected[mmsi, first["prev_ts"]] = (
                    last["ts"], first["prev_latitude"], first["prev_longitude"], last["latitude"],
                    last["longitude"], pytest.approx(km))
    got = {(r.mmsi, r.start_ts): tuple(r[2:]) for r in plans.vessel_trips(spark, small).collect()}
    assert got == expected


def test_pause_of_exactly_the_limit_parts_trips(spark):
    # Legs made up for the test: pauses of 3599 and 3600 seconds.
    rows, ts = [], 1_714_780_000
    for pause in (0, 3599, 3600):
        ts += pause + 600
        rows.append(("1", ts, ts - 600, 1.0, 1.0, 0.0, 0.0, 600, 30.0, 5.0, "ok"))
    found = traffic.trips(spark.createDataFrame(rows, LEG)).collect()
    assert sorted(r.total_km for r in found) == [5.0, 10.0]


def test_density_counts_ships_and_km_per_cell(spark, small, legs_of_ships):
    km, ships = Counter(), defaultdict(set)
    for leg in legs_of_ships:
        km[_cell(leg)] += leg["distance_km"]
        ships[_cell(leg)].add(leg["mmsi"])
    got = {(r.cell_lat, r.cell_lon): (r.n_vessels, r.total_km) for r in plans.density_map(spark, small).collect()}
    assert got == {cell: (len(ships[cell]), pytest.approx(km[cell])) for cell in km}


def test_stop_areas_join_chains_of_cells(spark):
    # Resting legs made up for the test: a winding chain, a lone cell, both antimeridian sides.
    chain = [(k, 5 + (k % 3 == 1)) for k in range(-20, 20)]
    cells = [*chain, (100, 100), (0, 11519), (0, -11520)]
    rows = [(str(k % 4), 100, 40, (lat + .5) / 64, (lon + .5) / 64, 0.0, 0.0, 60, 0.5, 0.0, "ok")
            for k, (lat, lon) in enumerate(cells)]
    got = traffic.stop_areas(spark.createDataFrame(rows, LEG)).collect()
    assert {(r.cell_lat, r.cell_lon): (r.n_cells, r.n_vessels, r.stay_s) for r in got} == {
        min(chain): (40, 4, 2400), (100, 100): (1, 1, 60), (0, 11519): (1, 1, 60), (0, -11520): (1, 1, 60)}
    area = next(r for r in got if r.n_cells == 40)
    assert area.latitude == pytest.approx(sum(lat + .5 for lat, _ in chain) / 40 / 64)


def test_encounters_equal_all_pairs(spark):
    # Fixes made up for the test: around a harbour, the antimeridian and the north pole.
    rng = np.random.default_rng(5)
    rows = []
    for lat, lon, width in ((55, 10, .03), (0, 180, .02), (89.995, 0, 180)):
        for k in range(150):
            east = (lon + rng.uniform(-width, width) + 180) % 360 - 180
            rows.append((str(k % 12), int(rng.integers(0, 900)), 0,
                         float(min(90, lat + rng.uniform(-.005, .02))), float(east), 0.0, 0.0, 1, 1.0, 1.0, "ok"))
    legs = spark.createDataFrame(rows, LEG)
    a = legs.select(F.col("mmsi").alias("a"), F.col("ts").alias("ta"), F.col("latitude").alias("la"),
                    F.col("longitude").alias("lo"))
    pairs = a.join(legs, (F.col("a") < F.col("mmsi")) & (F.abs(F.col("ts") - F.col("ta")) <= 60))
    met = with_geodesic_km(pairs, "la", "lo", "latitude", "longitude", "km").where("km <= 1")
    expected = {(r.a, r.mmsi): tuple(r[2:]) for r in met.groupBy("a", "mmsi").agg(
        F.min(F.least("ts", "ta")), F.max(F.greatest("ts", "ta")), F.min("km")).collect()}
    got = {(r.mmsi_a, r.mmsi_b): tuple(r[2:]) for r in traffic.encounters(legs).collect()}
    assert len(got) > 30
    assert got == {pair: (first, last, pytest.approx(km, abs=1e-6)) for pair, (first, last, km) in expected.items()}


def test_fixes_are_copied_to_few_meeting_places(spark, monkeypatch):
    rng = np.random.default_rng(6)
    legs = spark.createDataFrame(
        [(str(k % 9), int(rng.integers(0, 9000)), 0, float(rng.uniform(54, 58)), float(rng.uniform(8, 14)),
          0.0, 0.0, 1, 1.0, 1.0, "ok") for k in range(2000)], LEG)
    copies, join = [], type(legs).join
    monkeypatch.setattr(type(legs), "join", lambda a, b, *on: copies.append(b.count()) or join(a, b, *on))
    traffic.encounters(legs)
    assert 2000 <= copies[0] < 2000 * 7


def _regions(mask):
    """Connected sets of True pixels by flood fill, in the order in which they are met."""
    left = {(int(y), int(x)) for y, x in np.argwhere(mask)}
    for start in sorted(left):
        if start in left:
            left.discard(start)
            region, queue = [], [start]
            while queue:
                y, x = queue.pop()
                region.append((y, x))
                near = {(y + i, x + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
                left -= near
                queue.extend(near)
            yield region


def test_largest_region_equals_flood_fill():
    rng = np.random.default_rng(3)
    for share in (.05, .2, .35, .5, .9):
        for shape in ((1, 9), (9, 1), (12, 17), (30, 30)):
            mask = rng.random(shape) < share
            mask[0, 0] |= not mask.any()
            y, x = np.array(max(_regions(mask), key=len)).T
            assert raster.largest_region(mask) == {
                "area": len(y), "x_min": x.min(), "x_max": x.max(), "y_min": y.min(), "y_max": y.max(),
                "x_center": pytest.approx(x.mean()), "y_center": pytest.approx(y.mean())}


def test_split_level_takes_the_lowest_of_equal_levels():
    counts = np.zeros(256, int)
    assert raster.split_level(counts) is None
    counts[[10, 20, 30]] = 4, 3, 4  # symmetric: 10 and 20 split equally well
    assert raster.split_level(counts) == 10
    counts[[10, 30]] = 0
    assert raster.split_level(counts) is None


def test_snapshots(spark, small, legs_of_ships):
    want = {}
    for leg in legs_of_ships:
        for t in range(leg["prev_ts"] // 600 * 600 + 600, leg["ts"] + 1, 600):
            share = (t - leg["prev_ts"]) / leg["dt_s"]
            way = (leg["longitude"] - leg["prev_longitude"] + 180) % 360 - 180
            assert (leg["mmsi"], t) not in want
            want[leg["mmsi"], t] = (leg["prev_latitude"] + share * (leg["latitude"] - leg["prev_latitude"]),
                                    (leg["prev_longitude"] + share * way + 180) % 360 - 180, leg["dt_s"])
    got = {(r.mmsi, r.snapshot_ts): r[2:] for r in plans.fleet_snapshots(spark, small).collect()}
    assert got.keys() == want.keys() and want
    assert all(v == pytest.approx(want[k], abs=1e-9) for k, v in got.items())


def test_snapshots_go_the_shorter_way_round(spark):
    rows = [(1200, 179.0, -179.0), (1200, -179.0, 179.0), (1200, 0.0, 180.0), (1200, 90.0, -90.0), (601, 1.0, 5.0), (599, 1.0, 5.0)]
    legs = spark.createDataFrame([(str(n), ts, 0, 0.0, new, 2.0, old, ts, 1.0, 1.0, "ok") for n, (ts, old, new) in enumerate(rows)], LEG)
    got = [(r.mmsi, r.snapshot_ts, r.latitude, r.longitude) for r in traffic.snapshots(legs).orderBy("mmsi", "snapshot_ts").collect()]
    assert got == [("0", 600, 1, -180), ("0", 1200, 0, -179), ("1", 600, 1, -180), ("1", 1200, 0, 179), ("2", 600, 1, 90),
                   ("2", 1200, 0, -180), ("3", 600, 1, -180), ("3", 1200, 0, -90),
                   ("4", 600, pytest.approx(2 - 1200 / 601), pytest.approx(1 + 2400 / 601))]


def _in_area(corners, x, y):
    """By exact fractions: on an edge, or an odd number of edges to the east."""
    x, y, inside = Fraction(x), Fraction(y), False
    for (x0, y0), (x1, y1) in zip(corners, corners[1:] + corners[:1]):
        x0, y0, x1, y1 = map(Fraction, (x0, y0, x1, y1))
        if min(y0, y1) <= y <= max(y0, y1):
            if y0 == y1:
                if min(x0, x1) <= x <= max(x0, x1):
                    return True
                continue
            at = x0 + (x1 - x0) * (y - y0) / (y1 - y0)
            if at == x:
                return True
            if at > x and y < max(y0, y1):
                inside = not inside
    return inside


def test_area_visits(spark, small, legs_of_ships):
    # Made up for the test: a dented area, one around everything, a bow tie, a line and none.
    areas = {"dent": [(8.0, 53.0), (14.0, 54.0), (11.0, 56.0), (13.0, 59.0)], "all": [(-180.0, -90.0), (180.0, -90.0), (180.0, 90.0), (-180.0, 90.0)],
             "tie": [(9.0, 54.0), (13.0, 58.0), (13.0, 54.0), (9.0, 58.0)], "line": [(10.0, 55.0), (12.0, 57.0)], "none": []}
    table = spark.createDataFrame(list(areas.items()), "area_id string, corners array<struct<longitude:double,latitude:double>>")
    want = []
    for name, corners in areas.items():
        for mmsi, track in _by_vessel(legs_of_ships).items():
            for inside, run in groupby(track, lambda leg: _in_area(corners, leg["longitude"], leg["latitude"])):
                run = [leg["ts"] for leg in run]
                if inside:
                    want.append((name, mmsi, run[0], run[-1], len(run)))
    assert sorted(map(tuple, plans.area_visits(spark, small, table).collect())) == sorted(want)
    assert {w[0] for w in want} >= {"dent", "all", "tie"}


def test_edges_and_corners_belong_to_an_area(spark):
    corners = [(0.0, 0.0), (1.5, 0.0), (0.5, 0.5), (0.0, 1.5)]
    table = spark.createDataFrame([("a", corners)], "area_id string, corners array<struct<longitude:double,latitude:double>>")
    points = [(x / 8, y / 8) for x in range(-2, 14) for y in range(-2, 14)]
    positions = spark.createDataFrame(points, "longitude float, latitude float")
    got = {(r.longitude, r.latitude) for r in within_areas(positions, table).collect()}
    assert got == {p for p in points if _in_area(corners, *p)} and {*corners, (1.0, 0.25)} <= got


def _predictions(rows):
    """By counting all other vessels' statuses anew for each vessel and speed."""
    band = lambda r: -1 if r.sog is None or not 0 <= r.sog < np.float32(102.3) else min(int(2 * r.sog), 20)
    known = Counter((r.mmsi, band(r), r.nav_status) for r in rows if r.nav_status != "Unknown value")
    found = {}
    for mmsi, at in {(r.mmsi, band(r)) for r in rows}:
        near, every = Counter(), Counter()
        for (other, speed, status), n in known.items():
            if other != mmsi:
                every[status] += n
                near[status] += n if speed == at else 0
        best = +near or every
        found[mmsi, at] = max(best, key=lambda s: (best[s], s)) if best else None
    return Counter((r.mmsi, r.ts, r.nav_status, found[r.mmsi, band(r)]) for r in rows)


def test_status_inference(spark, data_root):
    reports = vessels.read_reports(spark, f"{data_root}/sf0.01")
    ships = vessels.rp.valid_reports(reports).where("mmsi IS NOT NULL AND mobile_type IN ('Class A', 'Class B')")
    got = plans.status_inference(spark, f"{data_root}/sf0.01").collect()
    assert Counter((r.mmsi, r.ts, r.nav_status, r.predicted_status) for r in got) == _predictions(ships.collect())
    known = [r for r in got if r.nav_status != "Unknown value"]
    assert sum(r.nav_status == r.predicted_status for r in known) >= 0.85 * len(known) > 0


def test_a_vessel_does_not_learn_from_itself(spark):
    made = [("05/05/2024 00:00:01", "Class A", m, 55.0, 11.0, s, v) for m, s, v in
            [("1", "Moored", 0.0), ("1", "Moored", 0.0), ("2", "Sailing", 9.0), ("2", "Unknown value", 0.1), ("2", "Sailing", None)]]
    columns = "report_time string, mobile_type string, mmsi string, latitude float, longitude float, nav_status string, sog float"
    reports = spark.createDataFrame(made, columns)
    got = {(r.mmsi, r.predicted_status) for r in traffic.infer_status(reports).collect()}
    assert got == {("1", "Sailing"), ("2", "Moored")}
    alone = traffic.infer_status(reports.where("mmsi = '1'")).collect()
    assert len(alone) == 2 and {r.predicted_status for r in alone} == {None}
