import os

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.functions import png, raster
from tidemark.operators import images as im
from tidemark.operators._arrow import map_rows
from tidemark.plans import image_catalog
from tidemark.plans import images as P
from tidemark.plans.sql import statement
from tidemark.session import job_folder


def _np(row):
    return np.frombuffer(row.data, np.uint8).reshape(row.height, row.width, row.n_channels)


def test_dir_scan_matches_sql(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW image_files AS SELECT * FROM '{odd}/image_files.parquet'")
    want = sorted((r[0], r[1]) for r in con.execute(statement("image_entries")).fetchall())
    got = sorted((r.image_id, r.length) for r in P.scan(spark, odd).collect())
    assert got == want


def test_load_and_invalid_split_the_folder(spark, odd):
    listing = P.read_listing(spark, odd)
    colour = P.colour_images(spark, odd).collect()
    grey = {r.image_id: r for r in P.grey_images(spark, odd).collect()}
    invalid = P.invalid_files(spark, odd).filter(F.col("folder") == "image_files").collect()
    assert len(colour) + len(invalid) == listing.count()
    for r in colour:
        g = grey[r.image_id]
        assert (r.n_channels, g.n_channels) == (3, 1)
        assert (g.height, g.width) == (r.height, r.width)
        assert len(r.data) == r.height * r.width * 3


def test_histogram_median_and_budget(spark, small):
    grey = {r.image_id: _np(r)[:, :, 0] for r in P.grey_images(spark, small).collect()}
    hist = {}
    for r in P.histograms(spark, small).collect():
        hist.setdefault(r.image_id, np.zeros(256, np.int64))[r.level] = r.n
    cum = {(r.image_id, r.level): r.cum for r in P.cumulative_histograms(spark, small).collect()}
    medians = {r.image_id: r for r in P.median_levels(spark, small).collect()}
    approx = {r.image_id: r for r in P.median_levels_approx(spark, small).collect()}
    budgets = {r.image_id: r for r in P.noise_budgets(spark, small).collect()}
    for key, g in grey.items():
        want = np.bincount(g.ravel(), minlength=256)
        assert np.array_equal(hist[key], want)
        running = np.cumsum(want)
        assert all(cum[(key, lv)] == running[lv] for lv in range(256))
        t = int(np.argmax(2 * running >= g.size))
        assert medians[key].threshold == t and medians[key].n_pixels == g.size
        assert approx[key].threshold == t
        black = int((g <= t).sum())
        assert budgets[key].black == black and budgets[key].n_noise == black // 10
        assert 2 * black >= g.size
    total = {r.level: r.n for r in P.collection_histogram(spark, small).collect()}
    assert len(total) == 256 and sum(total.values()) == sum(g.size for g in grey.values())


def test_binarise_and_noise(spark, odd):
    grey = {r.image_id: _np(r)[:, :, 0] for r in P.grey_images(spark, odd).collect()}
    levels = {r.image_id: r.threshold for r in P.median_levels(spark, odd).collect()}
    bw = {r.image_id: _np(r)[:, :, 0] for r in P.binarised(spark, odd).collect()}
    noisy = {r.image_id: _np(r)[:, :, 0] for r in P.noisy(spark, odd, seed=5).collect()}
    mask = {}
    for r in P.noise_mask(spark, odd, seed=5).collect():
        mask.setdefault(r.image_id, set()).add((r.y, r.x))
    again = P.noise_mask(spark, odd, seed=5).collect()
    other = P.noise_mask(spark, odd, seed=6).collect()
    assert sorted(again) == sorted(P.noise_mask(spark, odd, seed=5).collect())
    assert sorted(map(tuple, again)) != sorted(map(tuple, other))
    expected_draws, drawn = 0.0, 0
    for key, g in grey.items():
        t = levels[key]
        assert np.array_equal(bw[key], np.where(g > t, 255, 0))
        assert 2 * int((bw[key] == 0).sum()) >= g.size
        n = int((g <= t).sum()) // 10
        positions = mask.get(key, set())
        assert (len(positions) == 0) == (n == 0) and len(positions) <= n
        h, w = g.shape
        assert all(0 <= y < h and 0 <= x < w for y, x in positions)
        changed = np.argwhere(noisy[key] != bw[key])
        assert all((int(y), int(x)) in positions for y, x in changed)
        assert not ((noisy[key] == 255) & (bw[key] == 0)).any()
        expected_draws += g.size * (1 - (1 - 1 / g.size) ** n)
        drawn += len(positions)
    assert abs(drawn - expected_draws) <= 0.05 * expected_draws + 10


def test_constant_threshold_and_blur(spark, small):
    grey = {r.image_id: _np(r)[:, :, 0] for r in P.grey_images(spark, small).collect()}
    for r in P.constant_threshold(spark, small).collect():
        assert np.array_equal(_np(r)[:, :, 0], np.where(grey[r.image_id] > 127, 255, 0))
    colour = {r.image_id: _np(r) for r in P.colour_images(spark, small).collect()}
    from tidemark.functions.raster import gaussian_blur5
    for r in P.blurred(spark, small).collect():
        assert np.array_equal(_np(r), gaussian_blur5(colour[r.image_id]))


def test_keypoints(spark, small):
    corners = P.fast_corners(spark, small).collect()
    kept = P.keypoints(spark, small).collect()
    counts = {r.image_id: r for r in P.keypoint_counts(spark, small).collect()}
    assert set((r.image_id, r.x, r.y, r.score) for r in kept) <= set(
        (r.image_id, r.x, r.y, r.score) for r in corners)
    for key, c in counts.items():
        assert c.n_keypoints <= c.n_corners
        assert c.n_corners == sum(1 for r in corners if r.image_id == key)
    overlays = {r.image_id: _np(r) for r in P.keypoint_overlays(spark, small).collect()}
    photos = {r.image_id: _np(r) for r in im.load_colour(
        P.read_listing(spark, small, "kernel_photos")).collect()}
    assert overlays.keys() == photos.keys()
    for key, img in overlays.items():
        diff = np.argwhere((img != photos[key]).any(axis=2))
        assert all((img[y, x] == [255, 0, 0]).all() for y, x in diff)


def test_catalog_merge_is_idempotent(spark, odd):
    root = job_folder(spark, "test-catalog")
    listing = P.read_listing(spark, odd)
    first = image_catalog.merge_listing(spark, root, listing, batch_seconds=14 * 86400)
    rows = sorted((r.image_id, r.data) for r in first.collect())
    again = image_catalog.merge_listing(spark, root, listing, batch_seconds=3 * 86400)
    assert sorted((r.image_id, r.data) for r in again.collect()) == rows
    assert [k for k, _ in rows] == sorted(r.image_id for r in P.colour_images(spark, odd).collect())
    # Merging again also leaves the report of undecodable entries complete.
    bad = {r.image_id for r in P.invalid_files(spark, odd).filter("folder = 'image_files'").collect()}
    assert {r.image_id for r in image_catalog.undecodable(spark, root).collect()} == bad and bad
    # An older entry never replaces a newer one.
    old = listing.withColumn("modification_time", F.col("modification_time") - F.expr("INTERVAL 400 DAYS"))
    image_catalog.merge_entries(spark, root, old.withColumn("content", F.lit(b"junk")))
    assert sorted((r.image_id, r.data) for r in image_catalog.catalog(spark, root).collect()) == rows


def test_catalog_follows_changes_without_rewriting(spark, small):
    root = job_folder(spark, "test-catalog-changes")
    listing = P.read_listing(spark, small)
    count = image_catalog.merge_listing(spark, root, listing).count()
    folder = f"{root}/versions".removeprefix("file:")
    before = {n: os.stat(f"{folder}/{n}").st_mtime_ns for n in os.listdir(folder) if n.endswith(".parquet")}
    name = image_catalog.catalog(spark, root).agg(F.min("image_id")).first()[0]
    later = listing.filter(F.col("path").endswith(f"/{name}")).withColumn(
        "modification_time", F.col("modification_time") + F.expr("INTERVAL 1 DAY"))
    image_catalog.merge_entries(spark, root, later.withColumn("content", F.lit(b"junk")))
    now = image_catalog.catalog(spark, root)
    assert now.count() == count - 1 and not now.filter(F.col("image_id") == name).count()
    assert image_catalog.undecodable(spark, root).filter(F.col("image_id") == name).count() == 1
    assert before.items() <= {n: os.stat(f"{folder}/{n}").st_mtime_ns for n in os.listdir(folder)}.items()


def test_a_function_maps_every_image(spark, small):
    images = {r.image_id: _np(r) for r in P.colour_images(spark, small).collect()}
    turned = im.apply_function(P.colour_images(spark, small), lambda pixels: pixels[::-1, :, 0]).collect()
    assert len(turned) == len(images)
    assert all((_np(r)[:, :, 0] == images[r.image_id][::-1, :, 0]).all() for r in turned)


def test_png_rejects_are_reported_by_content(spark, odd):
    listing = P.read_listing(spark, odd).collect()
    report = {r.image_id for r in P.invalid_files(spark, odd).filter(
        F.col("folder") == "image_files").collect()}
    for row in listing:
        name = row.path.rsplit("/", 1)[-1]
        try:
            png.decode_png(bytes(row.content))
            assert name not in report
        except png.PngError:
            assert name in report


def test_duplicate_files_match_brute_force(spark, odd):
    import hashlib
    groups = {}
    for row in P.read_listing(spark, odd).collect():
        digest = hashlib.sha256(bytes(row.content)).hexdigest()
        groups.setdefault(digest, []).append(row.path.rsplit("/", 1)[-1])
    want = sorted((name, d, len(names)) for d, names in groups.items() if len(names) > 1
                  for name in names)
    got = sorted((r.image_id, r.digest, r.copies) for r in P.duplicate_files(spark, odd).collect())
    assert got == want and got


def test_duplicate_files_match_sql(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW image_files AS SELECT * FROM '{odd}/image_files.parquet'")
    want = sorted((r[0], r[1], r[3]) for r in con.execute(statement("duplicate_files")).fetchall())
    got = sorted((r.image_id, r.digest, r.copies) for r in P.duplicate_files(spark, odd).collect())
    assert got == want


def test_many_noise_draws_stay_fast_and_distinct(spark):
    row = spark.createDataFrame([("a", 3000, 4000, 500_000)], "image_id string, height int, width int, n_noise bigint")
    places = im.noise_positions(im.noise_draws(row, 1))
    n, distinct, y, x = places.agg(F.count("*"), F.count_distinct("y", "x"), F.max("y"), F.max("x")).first()
    assert 480_000 < n == distinct and y < 3000 and x < 4000


def test_small_output_batches_lose_nothing(spark, small):
    listing = P.read_listing(spark, small).select("path", "length")
    twice = map_rows(listing, lambda row: [{"path": row["path"], "data": b"12"}] * 2,
                     "path string, data binary", output_bytes=3)
    assert twice.groupBy("path").count().where("count = 2").count() == listing.count()


def test_pixel_rows_rebuild_the_images(spark, small, monkeypatch):
    monkeypatch.setattr(im, "_VALUES", 1000)  # several stretches for each image
    images = {r.image_id: _np(r) for r in P.colour_images(spark, small).collect()}
    found = P.pixels(spark, small).toPandas()
    assert len(found) == sum(i.size for i in images.values())
    for name, rows in found.groupby("image_id"):
        assert np.array_equal(images[name][rows.y, rows.x, rows.c], rows.v)


def test_corners_in_bands_equal_corners_at_once():
    photo = np.random.default_rng(1).integers(0, 256, (40, 31), np.uint8)
    for ring in ("9_16", "7_12", "5_8"):
        whole = raster.fast_corners(photo, 10, ring)
        assert len(whole[0])
        for pixels in (1, 100, 500):
            assert all(map(np.array_equal, whole, raster.fast_corners(photo, 10, ring, pixels)))


def test_large_results_leave_a_task_in_small_batches(spark):
    class Rows:
        def mapInArrow(self, run, schema):
            return run([pa.RecordBatch.from_pydict({"n": list(range(40))})])

    batches = list(map_rows(Rows(), lambda row: [{"data": bytes(1 << 20)}], "data binary"))
    assert sum(b.num_rows for b in batches) == 40
    assert max(b.nbytes for b in batches) < 9 << 20
