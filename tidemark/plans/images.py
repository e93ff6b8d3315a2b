"""Image-collection queries over stored folder listings.

The tables ``image_files`` and ``kernel_photos`` hold a folder as Spark's
``binaryFile`` source lists it (path, modification_time, length, content); each
function reads one and returns a DataFrame.  File-writing jobs are in
:mod:`tidemark.plans.image_jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import images as im
from tidemark.operators import keypoints as kp
from tidemark.operators import lookalikes as la
from tidemark.sources.images import dir_scan


def read_listing(spark: SparkSession, tables_dir: str, table: str = "image_files") -> DataFrame:
    """A stored folder listing."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The general image folder as a table keyed by file name."""
    return dir_scan(read_listing(spark, tables_dir))


def colour_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable image as blue-green-red pixels."""
    return im.load_colour(read_listing(spark, tables_dir))


def grey_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable image as one grey channel."""
    return im.load_grey(read_listing(spark, tables_dir))


def invalid_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable entries of both folders."""
    parts = [im.invalid_entries(read_listing(spark, tables_dir, t), t)
             for t in ("image_files", "kernel_photos")]
    return parts[0].unionByName(parts[1]).select("folder", "image_id", "length")


def pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour images exploded to one row per pixel channel."""
    return im.pixel_rows(im.load_colour(read_listing(spark, tables_dir)))


def histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grey-level histogram per image, 256 rows each."""
    return im.histogram_rows(im.grey_histograms(read_listing(spark, tables_dir)))


def cumulative_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running pixel count by grey level per image."""
    return im.cumulative_rows(im.grey_histograms(read_listing(spark, tables_dir)))


def median_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-median grey level (the binarisation threshold) per image."""
    return im.median_levels(im.grey_histograms(read_listing(spark, tables_dir)))


def median_levels_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower median for very large images: exact, as decoding costs more than counting."""
    return median_levels(spark, tables_dir)


def noise_budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Black pixels after binarisation and the number of noise draws per image."""
    hist = im.with_threshold(im.grey_histograms(read_listing(spark, tables_dir)))
    return im.with_noise_budget(hist).select("image_id", "black", "n_noise")


def collection_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grey-level histogram of the whole folder, 256 rows.

    The 256-element arrays are summed with a partial aggregate per task, so only
    256 counts per task reach the final aggregate.
    """
    rows = im.histogram_rows(im.grey_histograms(read_listing(spark, tables_dir)))
    levels = rows.sparkSession.range(256).select(F.col("id").cast("int").alias("level"))
    totals = rows.groupBy("level").agg(F.sum("n").alias("n"))
    return (levels.join(F.broadcast(totals), "level", "left")
            .select("level", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def constant_threshold(spark: SparkSession, tables_dir: str, t: int = 127) -> DataFrame:
    """Grey images binarised at a constant level."""
    return im.threshold_constant(im.load_grey(read_listing(spark, tables_dir)), t)


def blurred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour images blurred with the 5x5 binomial kernel."""
    return im.gaussian_blur(im.load_colour(read_listing(spark, tables_dir)))


def noise_mask(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Reproducible noise positions, about a tenth of each image's black pixels."""
    hist = im.with_threshold(im.grey_histograms(read_listing(spark, tables_dir)))
    return im.noise_positions(im.noise_draws(im.with_noise_budget(hist), seed))


def binarised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every image binarised at its own lower median."""
    hist = im.with_threshold(im.grey_with_histogram(read_listing(spark, tables_dir)))
    return im.binarise_at(hist)


def noisy(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Binarised images with pepper noise at the seeded positions."""
    hist = im.with_threshold(im.grey_with_histogram(read_listing(spark, tables_dir)))
    drawn = im.noise_draws(im.with_noise_budget(hist), seed)
    return im.binarise_at(drawn, with_mask=True)


def fast_corners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FAST 9-of-16 corners with scores, before suppression, in the photo folder."""
    return kp.corner_rows(kp.detect(read_listing(spark, tables_dir, "kernel_photos")))


def fast_corners_ring_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FAST corners with the 7-of-12 and 5-of-8 rings."""
    listing = read_listing(spark, tables_dir, "kernel_photos")
    parts = [kp.corner_rows(kp.detect(listing, ring=r)).select(F.lit(r).alias("ring"), "*")
             for r in ("7_12", "5_8")]
    return parts[0].unionByName(parts[1])


def keypoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FAST corners that survive non-maximum suppression."""
    return kp.corner_rows(kp.detect(read_listing(spark, tables_dir, "kernel_photos")),
                          kept_only=True)


def keypoint_overlays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour photos with a blue ring around every kept keypoint."""
    detected = kp.detect(read_listing(spark, tables_dir, "kernel_photos"), draw=True)
    return detected.select(*im.IMAGE_COLUMNS)


def keypoint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corners and kept keypoints per photo."""
    return kp.corner_counts(kp.detect(read_listing(spark, tables_dir, "kernel_photos")))


def mirror(pixels):
    """Example per-image function: flip left to right."""
    return pixels[:, ::-1]


def mapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's per-image function (here :func:`mirror`) applied to every image."""
    return im.apply_function(im.load_colour(read_listing(spark, tables_dir)), mirror)


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of the general image folder that are byte-identical copies of another."""
    return im.duplicate_entries(read_listing(spark, tables_dir))


def kernel_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area, bounding box and centre of the nut in every photo, for sorting by size."""
    return im.measure_objects(read_listing(spark, tables_dir, "kernel_photos"))


def lookalikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every image the other one that looks most like it, to find resized or re-saved copies."""
    return la.nearest_images(read_listing(spark, tables_dir))
