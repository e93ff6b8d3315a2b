"""Marked areas of the sea: which of them hold a position, and vessels' visits to them.

An areas table has ``area_id`` and ``corners``, an array of (longitude, latitude) structs
in order around the area.  Edges are straight in degrees and belong to the area; where
edges cross one another, what they enclose twice lies outside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

CELLS_PER_DEGREE = 4
_HOUR = 3600


def holds(corners: Column, longitude: Column, latitude: Column) -> Column:
    """Whether an area holds a position.

    Edges that a line eastwards from the position crosses are counted; an odd number means
    inside.  Sides are told by a sign alone, without division, so a corner or edge in plain
    fractions of a degree holds exactly the positions on it.
    """
    x, y = longitude.cast("double"), latitude.cast("double")

    def edge(corner: Column, i: Column) -> Column:
        following = F.get(corners, (i + 1) % F.size(corners))
        return F.struct(*[side[name].cast("double").alias(f"{name[:3]}{k}")
                          for k, side in enumerate((corner, following)) for name in ("longitude", "latitude")])

    def turn(e: Column) -> Column:  # above 0 if the position lies left of the edge
        return (e["lon1"] - e["lon0"]) * (y - e["lat0"]) - (x - e["lon0"]) * (e["lat1"] - e["lat0"])

    def touches(e: Column) -> Column:
        return ((turn(e) == 0) & x.between(F.least(e["lon0"], e["lon1"]), F.greatest(e["lon0"], e["lon1"]))
                & y.between(F.least(e["lat0"], e["lat1"]), F.greatest(e["lat0"], e["lat1"])))

    def crossed(e: Column) -> Column:
        upwards, downwards = (e["lat0"] <= y) & (y < e["lat1"]), (e["lat1"] <= y) & (y < e["lat0"])
        return (upwards & (turn(e) > 0)) | (downwards & (turn(e) < 0))

    edges = F.transform(corners, edge)
    return F.exists(edges, touches) | (F.size(F.filter(edges, crossed)) % 2 == 1)


def within_areas(positions: DataFrame, areas: DataFrame) -> DataFrame:
    """Each position once for every area that holds it, with ``area_id``.

    Positions meet only areas whose bounding box reaches their grid cell.
    """
    def cells(name: str) -> Column:
        values = F.transform("corners", lambda corner: corner[name].cast("double"))
        return F.explode(F.sequence(F.floor(F.array_min(values) * CELLS_PER_DEGREE), F.floor(F.array_max(values) * CELLS_PER_DEGREE)))

    placed = (areas.where(F.size("corners") > 0).select("area_id", "corners", cells("longitude").alias("__x"))
              .select("*", cells("latitude").alias("__y")))
    cell = {c: F.floor(F.col(n).cast("double") * CELLS_PER_DEGREE) for c, n in (("__x", "longitude"), ("__y", "latitude"))}
    return (positions.withColumns(cell).join(placed, ["__x", "__y"])
            .where(holds(F.col("corners"), F.col("longitude"), F.col("latitude"))).drop("__x", "__y", "corners"))


def visits(fixes: DataFrame, areas: DataFrame) -> DataFrame:
    """The visit log: every unbroken run of a vessel's successive fixes in one area.

    ``fixes`` has ``mmsi, ts, latitude, longitude``, at most one fix per vessel and second.
    A vessel's fixes are numbered and its runs found hour by hour; only one row for each
    run and hour is put in order per vessel and area, however much a vessel sends.
    """
    by_hour = fixes.withColumn("hour", F.floor(F.col("ts") / _HOUR))
    before = F.sum("n").over(Window.partitionBy("mmsi").orderBy("hour")) - F.col("n")
    hours = by_hour.groupBy("mmsi", "hour").agg(F.count("*").alias("n")).select("mmsi", "hour", before.alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("mmsi", "hour").orderBy("ts"))
    inside = within_areas(by_hour.join(hours, ["mmsi", "hour"]).withColumn("place", place), areas)
    # In a run, a fix's place among all fixes and its place among those in the area grow together.
    step = F.row_number().over(Window.partitionBy("area_id", "mmsi", "hour").orderBy("place"))
    parts = inside.withColumn("run", F.col("place") - step).groupBy("area_id", "mmsi", "hour", "run").agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.min("ts").alias("enter_ts"), F.max("ts").alias("leave_ts"))
    track = Window.partitionBy("area_id", "mmsi").orderBy("first")
    begins = F.coalesce(F.col("first") != F.lag("last").over(track) + 1, F.lit(True)).cast("int")
    return (parts.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(track))
            .groupBy("area_id", "mmsi", "visit")
            .agg(F.min("enter_ts").alias("enter_ts"), F.max("leave_ts").alias("leave_ts"),
                 (F.max("last") - F.min("first") + 1).alias("n_fixes"))
            .drop("visit"))
