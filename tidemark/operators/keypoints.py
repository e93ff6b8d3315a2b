"""FAST keypoints for image collections.

Detection, non-maximum suppression and drawing run per image in one Arrow task; the
detected corners come back as a small array per image, which built-in Spark
expressions explode into ``keypoints`` rows or count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tidemark.functions import png, raster
from tidemark.operators._arrow import map_rows
from tidemark.operators.images import IMAGE_COLUMNS, IMAGE_SCHEMA, _decode, _entries, _image_row

FAST_THRESHOLD = 10
_CORNERS = "array<struct<x:int,y:int,score:int,kept:boolean>>"


def _find(grey: np.ndarray, threshold: int, ring: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Corners of one image as x, y and score, and which of them outscore their neighbours."""
    xs, ys, scores = raster.fast_corners(grey, threshold, ring)
    return xs, ys, scores, raster.suppress_non_maxima(*grey.shape, xs, ys, scores)


def overlay(bgr: np.ndarray, grey: np.ndarray, threshold: int = FAST_THRESHOLD, ring: str = "9_16") -> np.ndarray:
    """A copy of a colour image with a blue ring around every kept corner of its grey version."""
    xs, ys, _, kept = _find(grey, threshold, ring)
    return raster.draw_rings(bgr, xs[kept], ys[kept], ring)


def detect(listing: DataFrame, threshold: int = FAST_THRESHOLD, ring: str = "9_16",
           draw: bool = False) -> DataFrame:
    """Per valid image: ``corners`` (x, y, score, kept) and optionally the overlay.

    Images are decoded in colour and converted to grey for the segment test;
    ``kept`` marks corners that survive non-maximum suppression.  With ``draw`` the
    row also carries the image columns, holding a colour copy with a blue ring of
    the detector's ring pixels around every kept corner.
    """
    schema = "image_id string, corners " + _CORNERS
    if draw:
        schema = IMAGE_SCHEMA + ", corners " + _CORNERS

    def kernel(row):
        decoded, err = _decode(row)
        if decoded is None:
            return
        grey = png.to_grey(*decoded)
        xs, ys, scores, kept = _find(grey, threshold, ring)
        corners = [{"x": int(x), "y": int(y), "score": int(s), "kept": bool(k)}
                   for x, y, s, k in zip(xs, ys, scores, kept)]
        out = {"image_id": row["image_id"], "corners": corners}
        if draw:
            bgr = png.to_bgr(*decoded)
            out.update(_image_row(row["image_id"],
                                  raster.draw_rings(bgr, xs[kept], ys[kept], ring)))
        yield out

    return map_rows(_entries(listing), kernel, schema)


def corner_rows(detected: DataFrame, kept_only: bool = False) -> DataFrame:
    """One row per corner: ``image_id, x, y, score``; ``kept_only`` after suppression."""
    rows = detected.select("image_id", F.inline("corners"))
    if kept_only:
        rows = rows.filter(F.col("kept"))
    return rows.select("image_id", "x", "y", "score")


def corner_counts(detected: DataFrame) -> DataFrame:
    """Per image: corners before and after suppression."""
    return detected.select(
        "image_id", F.size("corners").cast("long").alias("n_corners"),
        F.size(F.filter("corners", lambda c: c["kept"])).cast("long").alias("n_keypoints"))
