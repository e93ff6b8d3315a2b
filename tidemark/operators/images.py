"""Image-collection operators: one row per image, pixels as row-major bytes.

An *images* table has ``image_id string, height int, width int, n_channels int,
data binary``; colour data is interleaved blue, green, red.  Pixel work runs in
``mapInArrow`` tasks over the NumPy kernels of :mod:`tidemark.functions.raster`, one
image at a time and with no shuffle; everything that follows from the pixels
(thresholds, noise budgets, noise positions, totals over a folder) is built-in
Spark expressions and aggregates over small per-image arrays.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions import png, raster
from tidemark.operators._arrow import map_rows
from tidemark.sources.images import entry_name

IMAGE_COLUMNS = ["image_id", "height", "width", "n_channels", "data"]
IMAGE_SCHEMA = "image_id string, height int, width int, n_channels int, data binary"

_DECODED = IMAGE_SCHEMA + ", length bigint, error string"
_HIST = IMAGE_SCHEMA + ", hist array<bigint>"

# Pixel values that leave a task in one row.
_VALUES = 1 << 20


def _entries(listing: DataFrame) -> DataFrame:
    return listing.select(entry_name(F.col("path")).alias("image_id"), "length", "content")


def _decode(row: dict):
    """Decode one folder entry; returns (pixels, colour type) or an error."""
    content = row["content"]
    try:
        return png.decode_png(content if content is not None else b""), None
    except png.PngError as exc:
        return None, str(exc)


def decode_bgr(row: dict) -> np.ndarray:
    """The blue-green-red pixels of one folder entry; raises PngError if it has none."""
    return png.to_bgr(*png.decode_png(row["content"] or b""))


def _image_row(image_id: str, arr: np.ndarray) -> dict:
    h, w = arr.shape[:2]
    c = 1 if arr.ndim == 2 else arr.shape[2]
    return {"image_id": image_id, "height": h, "width": w, "n_channels": c,
            "data": arr.tobytes()}


def _pixels(row: dict) -> np.ndarray:
    shape = (row["height"], row["width"], row["n_channels"])
    return np.frombuffer(row["data"], dtype=np.uint8).reshape(shape)


def decode_entries(listing: DataFrame, colour: bool | None = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every entry of a folder listing; undecodable ones get an ``error`` and no pixels.

    ``colour`` True gives 3-channel blue-green-red data, False one grey channel and
    None the file's own layout (grey files one channel, colour files three).  The listing's
    columns named in ``keep`` stay beside the pixels.
    """
    def kernel(row):
        decoded, err = _decode(row)
        kept = {name: row[name] for name in ("length", *keep)}
        if decoded is None:
            yield {"image_id": row["image_id"], "height": None, "width": None,
                   "n_channels": None, "data": None, "error": err, **kept}
            return
        if colour is None:
            grey_file = decoded[1] in (0, 4)
            arr = png.to_grey(*decoded) if grey_file else png.to_bgr(*decoded)
        else:
            arr = png.to_bgr(*decoded) if colour else png.to_grey(*decoded)
        yield {**_image_row(row["image_id"], arr), "error": None, **kept}

    entries = listing.select(entry_name(F.col("path")).alias("image_id"), "length", "content", *keep)
    extra = "".join(f", {name} {listing.schema[name].dataType.simpleString()}" for name in keep)
    return map_rows(entries, kernel, _DECODED + extra)


def load_colour(listing: DataFrame) -> DataFrame:
    """The valid images of a listing as 3-channel blue-green-red pixels."""
    return decode_entries(listing, True).filter(F.col("error").isNull()).select(*IMAGE_COLUMNS)


def load_grey(listing: DataFrame) -> DataFrame:
    """The valid images of a listing as one grey channel."""
    return decode_entries(listing, False).filter(F.col("error").isNull()).select(*IMAGE_COLUMNS)


def invalid_entries(listing: DataFrame, folder: str | None = None) -> DataFrame:
    """Entries that are not complete, valid 8-bit PNGs, with ``length`` and the reason.

    Each entry is decoded to tell, but no pixels leave the task.
    """
    def kernel(row):
        _, err = _decode(row)
        if err is not None:
            yield {"image_id": row["image_id"], "length": row["length"], "reason": err}

    entries = listing.select(entry_name(F.col("path")).alias("image_id"), "length", "content")
    out = map_rows(entries, kernel, "image_id string, length bigint, reason string")
    if folder is not None:
        out = out.select(F.lit(folder).alias("folder"), "*")
    return out


def grey_with_histogram(listing: DataFrame) -> DataFrame:
    """Valid images as grey pixels plus ``hist``: 256 exact counts per image."""
    def kernel(row):
        decoded, err = _decode(row)
        if decoded is not None:
            grey = png.to_grey(*decoded)
            yield {**_image_row(row["image_id"], grey), "hist": raster.histogram(grey.ravel()).tolist()}

    return map_rows(_entries(listing), kernel, _HIST)


def grey_histograms(listing: DataFrame) -> DataFrame:
    """As :func:`grey_with_histogram` without the pixels, which stay in the task."""
    def kernel(row):
        decoded, _ = _decode(row)
        if decoded is not None:
            grey = png.to_grey(*decoded)
            yield {"image_id": row["image_id"], "height": grey.shape[0], "width": grey.shape[1],
                   "hist": raster.histogram(grey.ravel())}

    return map_rows(_entries(listing), kernel, "image_id string, height int, width int, hist array<bigint>")


def histogram_rows(hist_images: DataFrame) -> DataFrame:
    """One row per image and grey level 0..255 with its pixel count ``n``."""
    return hist_images.select("image_id", F.posexplode("hist").alias("level", "n")).select(
        "image_id", F.col("level").cast("int").alias("level"), "n")


def with_cumulative(hist_images: DataFrame) -> DataFrame:
    """Add ``cum``: the running count of pixels at or below each level."""
    running = F.aggregate(
        "hist",
        F.struct(F.lit(0).cast("bigint").alias("s"), F.array().cast("array<bigint>").alias("c")),
        lambda acc, n: F.struct((acc["s"] + n).alias("s"),
                                F.concat(acc["c"], F.array(acc["s"] + n)).alias("c")))
    return hist_images.withColumn("cum", running["c"])


def cumulative_rows(hist_images: DataFrame) -> DataFrame:
    """One row per image and level with ``cum``, the pixels at or below the level."""
    return with_cumulative(hist_images).select(
        "image_id", F.posexplode("cum").alias("level", "cum")).select(
        "image_id", F.col("level").cast("int").alias("level"), "cum")


def lower_median(hist: Column, n_pixels: Column) -> Column:
    """The smallest level t whose running count reaches half the pixels: 2*cum(t) >= n."""
    running = F.aggregate(
        hist, F.struct(F.lit(0).cast("bigint").alias("s"), F.lit(-1).alias("t"),
                       F.lit(0).alias("i")),
        lambda acc, n: F.struct(
            (acc["s"] + n).alias("s"),
            F.when((acc["t"] < 0) & (2 * (acc["s"] + n) >= n_pixels), acc["i"])
            .otherwise(acc["t"]).alias("t"),
            (acc["i"] + 1).alias("i")))
    return running["t"]


def with_threshold(hist_images: DataFrame) -> DataFrame:
    """Add ``n_pixels`` and the lower-median ``threshold`` computed from ``hist``."""
    n = F.aggregate("hist", F.lit(0).cast("bigint"), lambda a, b: a + b)
    return (hist_images.withColumn("n_pixels", n)
            .withColumn("threshold", lower_median(F.col("hist"), F.col("n_pixels"))))


def median_levels(hist_images: DataFrame) -> DataFrame:
    """Per image: ``n_pixels`` and its binarisation ``threshold``."""
    n = (F.col("height").cast("bigint") * F.col("width"))
    return hist_images.select("image_id", n.alias("n_pixels"),
                              lower_median(F.col("hist"), F.aggregate(
                                  "hist", F.lit(0).cast("bigint"), lambda a, b: a + b))
                              .alias("threshold"))


def with_noise_budget(thresholded: DataFrame, ratio_tenths: int = 1) -> DataFrame:
    """Add ``black`` (pixels at or below the threshold) and ``n_noise`` = black // 10.

    ``ratio_tenths`` scales the budget in tenths of the black area; the default is
    one tenth.
    """
    black = F.aggregate(F.slice("hist", 1, F.col("threshold") + 1),
                        F.lit(0).cast("bigint"), lambda a, b: a + b)
    return (thresholded.withColumn("black", black)
            .withColumn("n_noise", F.floor(F.col("black") * ratio_tenths / 10).cast("bigint")))


def noise_draws(budget: DataFrame, seed: int | str) -> DataFrame:
    """Add ``places``: where ``n_noise`` seeded draws fall, each place ``y * width + x`` once.

    Draw i takes its row from the first 8 hex digits of md5('seed:image_id:i:y') and
    its column from md5('seed:image_id:i:x'), each modulo the axis length: uniform,
    with replacement, and the same on any cluster layout.  Built-in expressions only.
    """
    def axis(i, name, size):
        digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("image_id"), i.cast("string"),
                                   F.lit(name)))
        return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"),
                      F.col(size).cast("bigint")).cast("int")

    # Integers, as Spark compares those by hash, but structs with one another.
    width = F.col("width").cast("bigint")
    places = F.array_distinct(F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("n_noise") - 1),
        lambda i: axis(i, "y", "height") * width + axis(i, "x", "width")))
    return budget.withColumn("places", F.when(F.col("n_noise") > 0, places).otherwise(F.array().cast("array<bigint>")))


def noise_positions(drawn: DataFrame) -> DataFrame:
    """One row per image and noise position: ``image_id, y, x``."""
    rows = drawn.select("image_id", F.col("width").cast("bigint").alias("width"), F.explode("places").alias("place"))
    return rows.select("image_id", F.floor(F.col("place") / F.col("width")).cast("int").alias("y"),
                       F.pmod("place", "width").cast("int").alias("x"))


def binarise_at(thresholded: DataFrame, with_mask: bool = False) -> DataFrame:
    """Binarise grey images at their ``threshold`` column; ``with_mask`` clears ``places`` too."""
    def kernel(row):
        grey = _pixels(row)[:, :, 0]
        out = raster.binarise(grey, row["threshold"])
        if with_mask:
            out = raster.clear_places(out, row["places"])
        yield _image_row(row["image_id"], out)

    cols = IMAGE_COLUMNS + ["threshold"] + (["places"] if with_mask else [])
    return map_rows(thresholded.select(*cols), kernel, IMAGE_SCHEMA)


def threshold_constant(grey: DataFrame, t: int = 127) -> DataFrame:
    """Binarise grey images at a constant ``t``: 255 above it, 0 at or below."""
    return binarise_at(grey.select(*IMAGE_COLUMNS, F.lit(t).alias("threshold")))


def gaussian_blur(colour: DataFrame) -> DataFrame:
    """5x5 binomial blur of each channel; same size and channel count."""
    def kernel(row):
        yield _image_row(row["image_id"], raster.gaussian_blur5(_pixels(row)))

    return map_rows(colour.select(*IMAGE_COLUMNS), kernel, IMAGE_SCHEMA)


def pixel_rows(images: DataFrame) -> DataFrame:
    """One row per image, row y, column x and channel c with its byte value ``v``."""
    def kernel(row):
        values = np.frombuffer(row["data"], np.uint8).astype(np.int32)
        for start in range(0, len(values), _VALUES):
            yield {"image_id": row["image_id"], "width": row["width"], "n_channels": row["n_channels"],
                   "start": start, "values": values[start:start + _VALUES]}

    arrays = map_rows(images.select(*IMAGE_COLUMNS), kernel,
                      "image_id string, width int, n_channels int, start bigint, values array<int>")
    exploded = arrays.select("image_id", "width", "n_channels", "start", F.posexplode("values").alias("i", "v"))
    place = F.col("start") + F.col("i")
    pixel = F.floor(place / F.col("n_channels"))
    return exploded.select(
        "image_id",
        F.floor(pixel / F.col("width")).cast("int").alias("y"),
        F.pmod(pixel, F.col("width")).cast("int").alias("x"),
        F.pmod(place, F.col("n_channels")).cast("int").alias("c"),
        "v")


def apply_function(images: DataFrame, fn, out_channels: int | None = None) -> DataFrame:
    """Apply ``fn(ndarray) -> ndarray`` to every image, labelling results with ``image_id``.

    ``fn`` receives (height, width, channels) uint8 and returns a 2-D or 3-D uint8
    array of any size; Spark decides where each image runs.
    """
    def kernel(row):
        out = np.asarray(fn(_pixels(row)), dtype=np.uint8)
        if out.ndim == 3 and out.shape[2] == 1:
            out = out[:, :, 0]
        yield _image_row(row["image_id"], np.ascontiguousarray(out))

    return map_rows(images.select(*IMAGE_COLUMNS), kernel, IMAGE_SCHEMA)


def measure_objects(listing: DataFrame) -> DataFrame:
    """Size and place of the dark object in every valid photo of a listing.

    The photo's own best grey level parts the object from its light background
    (``threshold``); the largest connected dark region is the object.  A photo of a
    single grey value has area 0 and nulls in the other columns.
    """
    def kernel(row):
        decoded, _ = _decode(row)
        if decoded is None:
            return
        grey = png.to_grey(*decoded)
        grey = grey.reshape(grey.shape[:2])
        found = dict.fromkeys(names) | {"image_id": row["image_id"], "area": 0}
        found["threshold"] = raster.split_level(raster.histogram(grey.ravel()))
        if found["threshold"] is not None:
            found |= raster.largest_region(grey <= found["threshold"])
        yield found

    schema = ("image_id string, threshold int, area bigint, x_min int, x_max int, y_min int, "
              "y_max int, x_center double, y_center double")
    names = [column.split()[0] for column in schema.split(", ")]
    return map_rows(_entries(listing), kernel, schema)


def duplicate_entries(listing: DataFrame) -> DataFrame:
    """Folder entries whose bytes are identical to another entry's, with the group size.

    One row per such entry: ``image_id``, ``digest`` (SHA-256 of the content),
    ``length`` and ``copies`` (entries sharing the digest, at least 2).  Copies are
    counted with a partial aggregate on the digest and joined back, so a group holding
    a large share of the folder is never gathered into one task.
    """
    hashed = listing.select(entry_name(F.col("path")).alias("image_id"),
                            F.sha2(F.col("content"), 256).alias("digest"), "length")
    counts = (hashed.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
              .filter(F.col("copies") >= 2))
    return hashed.join(counts, "digest").select("image_id", "digest", "length", "copies")
