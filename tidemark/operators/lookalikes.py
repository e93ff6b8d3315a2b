"""The most similar other image of every image in a folder, found exactly.

Every image becomes 64 cells of 3 channel means, whatever its size.  Images that agree in
all of them are grouped first.  The rest are dealt to the nearest of some chosen images
(centres).  A distance to any centre bounds how far an image's nearest neighbour can be,
and by the triangle inequality many groups are then too far away to hold it.  An image goes
to each of the others in single precision, half its size; the few that come out nearest
are compared again in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import png
from tidemark.operators._arrow import map_rows
from tidemark.operators.images import decode_bgr
from tidemark.session import stored
from tidemark.sources.images import entry_name

GRID = 8
CENTRES = 256
BLOCK = 2000      # images of a group that are compared in one go
_SLACK = 1e-6     # well above the rounding errors of distances
_TIE = 1e-4       # well above what single precision changes in a distance
_FOUND = pa.schema([("image_id", pa.string()), ("difference", pa.float64()), ("nearest_id", pa.string())])


def _overlaps(pixels: int) -> np.ndarray:
    """How many eighths of each pixel lie in each cell, along one side of an image."""
    pixel, cell = np.arange(pixels) * GRID, np.arange(GRID)[:, None] * pixels
    return np.clip(np.minimum(pixel + GRID, cell + pixels) - np.maximum(pixel, cell), 0, None)


def cells(bgr: np.ndarray) -> np.ndarray:
    """The mean of each channel in each of the 8 by 8 equal parts of an image.

    The sums are whole numbers and are divided once, so an image enlarged by repeating its
    pixels has exactly the same means.
    """
    height, width = bgr.shape[:2]
    rows = np.einsum("iy,yxc->ixc", _overlaps(height), bgr.astype(np.int64))
    return (np.einsum("jx,ixc->ijc", _overlaps(width), rows) / (height * width)).ravel()


def signatures(listing: DataFrame) -> DataFrame:
    """image_id and cells (doubles as bytes) of every decodable image of a folder listing."""

    def kernel(row):
        try:
            yield {"image_id": row["image_id"], "cells": cells(decode_bgr(row)).tobytes()}
        except png.PngError:
            return

    return map_rows(listing.select(entry_name(F.col("path")).alias("image_id"), "content"), kernel,
                    "image_id string, cells binary")


def _matrix(column, kind=np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(-1, 3 * GRID * GRID).astype(np.float64, copy=False)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Root mean square differences of all rows, but for rounding."""
    squares = (left ** 2).sum(axis=1)[:, None] + (right ** 2).sum(axis=1) - 2 * left @ right.T
    return np.sqrt(np.maximum(squares, 0) / left.shape[1])


def _closest(seekers: pa.Table, members: pa.Table) -> pa.Table:
    """For each seeker the other members that may be its nearest, as far as single precision tells."""
    found = []
    if len(seekers) and len(members):
        members = members.sort_by("image_id")
        names = np.array(members["image_id"].to_pylist(), object)
        own, others = (_matrix(side["brief"].to_pylist(), np.float32) for side in (seekers, members))
        for name, look, row in zip(seekers["image_id"].to_pylist(), own, _distances(own, others)):
            row[names == name] = np.inf
            near = np.flatnonzero((row <= row.min() + 1e-3) & np.isfinite(row))
            if len(near):
                away = np.sqrt(((others[near] - look) ** 2).mean(axis=1))
                found += [{"image_id": name, "difference": away[k], "nearest_id": names[near[k]]}
                          for k in np.flatnonzero(away <= away.min() + _TIE)]
    return pa.Table.from_pylist(found, _FOUND)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full difference of each pair of images."""
    for batch in batches:
        own, other = (_matrix(batch.column(c).to_pylist()) for c in ("cells", "other"))
        exact = pa.array(np.sqrt(((other - own) ** 2).mean(axis=1)))
        yield pa.RecordBatch.from_arrays([batch.column("image_id"), exact, batch.column("nearest_id")], schema=_FOUND)


def _search(looks: DataFrame, centres: int, block: int) -> DataFrame:
    """image_id, difference and nearest_id of each look that only one image has."""
    chosen = looks.select("image_id", "cells").orderBy(F.xxhash64("image_id"), "image_id").limit(centres).collect()
    if len(chosen) < 2:
        return looks.sparkSession.createDataFrame([], "image_id string, difference double, nearest_id string")
    middle, middle_names = _matrix([r.cells for r in chosen]), np.array([r.image_id for r in chosen])

    def deal(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("image_id").to_pylist())
            looks = _matrix(batch.column("cells").to_pylist())
            away = _distances(looks, middle)
            home = away.argmin(axis=1)
            others = np.where(names[:, None] == middle_names, np.inf, away)
            yield pa.RecordBatch.from_arrays(
                [batch.column("image_id"), pa.array([look.tobytes() for look in looks.astype(np.float32)]),
                 batch.column("single"), pa.array(home.astype(np.int32)), pa.array(away.min(axis=1)),
                 pa.array(others.min(axis=1)), pa.array(list(away))],
                ["image_id", "brief", "single", "home", "radius", "reach", "away"])

    dealt = stored(looks.mapInArrow(deal, "image_id string, brief binary, single boolean, home int, radius double, "
                                          "reach double, away array<double>"))
    groups = dealt.groupBy("home").agg(F.max("radius").alias("radius"), F.count("*").alias("n"))
    size = {r.home: r for r in groups.collect()}  # at most one row a centre
    edges = F.array(*[F.lit(float(size[k].radius) if k in size else -np.inf) for k in range(len(chosen))])
    near = F.filter(F.transform(F.arrays_zip(F.col("away").alias("a"), edges.alias("r")), lambda x, k: F.when(
        x["a"] - x["r"] <= F.col("reach") + _SLACK, k)), lambda k: k.isNotNull())
    seekers = dealt.where("single").select("image_id", "brief", F.explode(near).alias("home"))
    asked = {r.home: r.n for r in seekers.groupBy("home").agg(F.count("*").alias("n")).collect()}

    # Large groups are cut on both sides, and every part of one side meets every part of the other.
    def parts(counts: dict) -> F.Column:
        return F.array(*[F.lit(-(-counts.get(k, 1) // block)) for k in range(len(chosen))])[F.col("home")]

    rows, columns = parts(asked), parts({k: r.n for k, r in size.items()})
    place = F.xxhash64("image_id")
    left = seekers.select("image_id", "brief", "home", F.pmod(place, rows).cast("int").alias("row"),
                          F.explode(F.sequence(F.lit(0), columns - 1)).alias("column"))
    right = dealt.select("image_id", "brief", "home", F.pmod(place, columns).cast("int").alias("column"),
                         F.explode(F.sequence(F.lit(0), rows - 1)).alias("row"))
    keys = ["home", "row", "column"]
    pair = "image_id string, difference double, nearest_id string"
    likely = stored(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_closest, pair))
    least = likely.groupBy("image_id").agg(F.min("difference").alias("least"))
    likely = likely.join(least, "image_id").where(F.col("difference") <= F.col("least") + _TIE)
    found = (likely.select("image_id", "nearest_id").join(looks.select("image_id", "cells"), "image_id")
             .join(looks.select(F.col("image_id").alias("nearest_id"), F.col("cells").alias("other")), "nearest_id")
             .select("image_id", "nearest_id", "cells", "other").mapInArrow(_measured, pair))
    best = F.min(F.struct("difference", "nearest_id")).alias("best")
    return found.groupBy("image_id").agg(best).select("image_id", "best.*")


def nearest_images(listing: DataFrame, centres: int = CENTRES, block: int = BLOCK) -> DataFrame:
    """For every image of a folder listing the other image that looks most like it.

    Returns image_id, nearest_id (the smallest name among equally near images) and
    difference (root mean square over the cells, 0 to 255); both are null for a lone
    image.  ``centres`` and ``block`` affect the speed only.  Entries that are no image
    are left out, repeated ones count once.
    """
    images = stored(signatures(listing).distinct())
    first = images.groupBy("cells").agg(F.min("image_id").alias("first"), F.count("*").alias("n"))
    same = images.join(first.where("n > 1"), "cells")
    second = same.where("image_id != first").groupBy("first").agg(F.min("image_id").alias("second"))
    copies = same.join(second, "first", "left").select(
        "image_id", F.when(F.col("image_id") != F.col("first"), F.col("first")).otherwise(F.col("second")).alias("nearest_id"),
        F.lit(0.0).alias("difference"))
    looks = stored(first.select(F.col("first").alias("image_id"), "cells", (F.col("n") == 1).alias("single")))
    found = _search(looks, centres, block)
    singles = looks.where("single").select("image_id").join(found, "image_id", "left")
    return copies.unionByName(singles).select("image_id", "nearest_id", "difference")
