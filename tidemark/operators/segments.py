"""Per-vessel time segments: distance totals with one shuffle of the reports.

A *segment* is the valid reports of one track key in one time unit (an hour by
default).  Legs inside a segment come from a window partitioned by (key, unit),
which spreads even a very hot transmitter over many tasks; the co-partitioned
aggregate that follows needs no further shuffle of the reports.  Each segment keeps
its first and last report, so the one leg that crosses into it from the previous
non-empty unit is measured later on the small segment table.  Inner legs plus
crossing legs are exactly the track's legs, so every total equals the row-wise one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.operators.tracks import (SPEED_LIMIT_KMH, classify_legs, with_leg_distance,
                                       with_leg_speed)

DEFAULT_UNIT_SECONDS = 3600


def unit_of(ts: Column, unit_seconds: int = DEFAULT_UNIT_SECONDS) -> Column:
    """Number of the time unit that holds epoch seconds."""
    return F.floor(ts / unit_seconds)


def segment_summaries(valid: DataFrame, keys: Sequence[str] = ("mmsi",),
                      unit_seconds: int = DEFAULT_UNIT_SECONDS,
                      limit_kmh: float = SPEED_LIMIT_KMH) -> DataFrame:
    """One row per (key, unit): report count, inner-leg sums and the end reports.

    ``valid`` needs the key columns, ``ts``, ``latitude`` and ``longitude``.  If it has the
    column ``unit`` (see :func:`unit_of`), rows already partitioned by key and unit stay so.
    """
    keys = list(keys)
    rows = valid if "unit" in valid.columns else valid.withColumn("unit", unit_of(F.col("ts"), unit_seconds))
    rows = rows.select(*keys, "ts", "latitude", "longitude", "unit")
    w = Window.partitionBy(*keys, "unit").orderBy("ts", "latitude", "longitude")
    rows = rows.withColumns({
        "prev_ts": F.lag("ts").over(w),
        "prev_latitude": F.lag("latitude").over(w),
        "prev_longitude": F.lag("longitude").over(w),
        "__next": F.lead("ts").over(w),
    })
    legs = classify_legs(with_leg_speed(with_leg_distance(rows)), limit_kmh)
    first, last = F.col("prev_ts").isNull(), F.col("__next").isNull()
    return legs.groupBy(*keys, "unit").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.sum(F.col("distance_km").cast("double")).alias("inner_km"),
        F.sum(F.coalesce(F.col("raw_km"), F.lit(0.0))).alias("inner_raw_km"),
        F.count_if(F.col("status") == "ok").alias("inner_ok"),
        F.count_if(F.col("status") == "zero_dt").alias("inner_zero_dt"),
        F.count_if(F.col("status") == "too_fast").alias("inner_too_fast"),
        F.min("ts").alias("first_ts"),
        F.max(F.when(first, F.col("latitude"))).alias("first_lat"),
        F.max(F.when(first, F.col("longitude"))).alias("first_lon"),
        F.max("ts").alias("last_ts"),
        F.max(F.when(last, F.col("latitude"))).alias("last_lat"),
        F.max(F.when(last, F.col("longitude"))).alias("last_lon"),
    )


def stitch_segments(summaries: DataFrame, keys: Sequence[str] = ("mmsi",),
                    limit_kmh: float = SPEED_LIMIT_KMH) -> DataFrame:
    """Add the crossing leg into each segment and the segment's plausible ``total_km``.

    The crossing leg runs from the previous non-empty segment's last report to this
    segment's first; it is classified like any other leg ('first' when there is no
    earlier segment).  ``total_km`` counts every leg whose later report lies in the
    segment; ``ok``, ``zero_dt``, ``too_fast`` and ``first`` count its legs by status.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("unit")
    edges = summaries.withColumns({
        "ts": F.col("first_ts"), "latitude": F.col("first_lat"),
        "longitude": F.col("first_lon"),
        "prev_ts": F.lag("last_ts").over(w),
        "prev_latitude": F.lag("last_lat").over(w),
        "prev_longitude": F.lag("last_lon").over(w),
    })
    edges = classify_legs(with_leg_speed(with_leg_distance(edges)), limit_kmh)
    status = F.col("status")
    return edges.select(
        *keys, "unit", "n_reports", "first_ts", "last_ts",
        (F.col("inner_km") + F.col("distance_km").cast("double")).alias("total_km"),
        (F.col("inner_raw_km") + F.coalesce(F.col("raw_km"), F.lit(0.0))).alias("raw_km"),
        (F.col("inner_ok") + (status == "ok").cast("long")).alias("ok"),
        (F.col("inner_zero_dt") + (status == "zero_dt").cast("long")).alias("zero_dt"),
        (F.col("inner_too_fast") + (status == "too_fast").cast("long")).alias("too_fast"),
        (status == "first").cast("long").alias("first"))


def segment_totals(valid: DataFrame, keys: Sequence[str] = ("mmsi",),
                   unit_seconds: int = DEFAULT_UNIT_SECONDS,
                   limit_kmh: float = SPEED_LIMIT_KMH) -> DataFrame:
    """Stitched segments of every track in ``valid``."""
    return stitch_segments(segment_summaries(valid, keys, unit_seconds, limit_kmh), keys,
                           limit_kmh)


def vessel_totals(stitched: DataFrame, keys: Sequence[str] = ("mmsi",)) -> DataFrame:
    """Plausible km per track key from stitched segments."""
    return stitched.groupBy(*keys).agg(F.sum("total_km").alias("total_km"))


def period_totals(stitched: DataFrame, period: str,
                  unit_seconds: int = DEFAULT_UNIT_SECONDS) -> DataFrame:
    """Plausible km and valid reports per vessel and UTC 'hour' or 'day'.

    Hour segments roll up to days exactly, because a leg belongs to the unit of its
    later report.
    """
    if 3600 % unit_seconds:
        raise ValueError("segments must divide the hour")
    start = F.col("unit") * F.lit(unit_seconds)
    if period == "hour" and unit_seconds < 3600:
        hour = F.timestamp_seconds(F.floor(start / 3600) * 3600)
        return (stitched.groupBy("mmsi", hour.alias("hour_start"))
                .agg(F.sum("total_km").alias("total_km"),
                     F.sum("n_reports").cast("long").alias("n_reports")))
    if period == "hour":
        return stitched.select("mmsi", F.timestamp_seconds(start).alias("hour_start"),
                               "total_km", "n_reports")
    if period == "day":
        day = F.date_from_unix_date(F.floor(start / 86400).cast("int"))
        return (stitched.withColumn("day", day).groupBy("mmsi", "day")
                .agg(F.sum("total_km").alias("total_km"),
                     F.sum("n_reports").cast("long").alias("n_reports")))
    raise ValueError("period must be 'hour' or 'day'")


def status_counts(stitched: DataFrame) -> DataFrame:
    """Legs per status over all tracks; all four statuses present."""
    sums = stitched.agg(*[F.coalesce(F.sum(s), F.lit(0)).cast("long").alias(s)
                          for s in ("first", "zero_dt", "too_fast", "ok")])
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("status"), F.col(s).alias("n"))
        for s in ("first", "zero_dt", "too_fast", "ok")])))


def jump_report(stitched: DataFrame) -> DataFrame:
    """Vessels with at least one 'too_fast' leg and the distance the limit removed."""
    per_vessel = stitched.groupBy("mmsi").agg(
        F.sum("too_fast").cast("long").alias("too_fast_legs"),
        F.sum("zero_dt").cast("long").alias("zero_dt_legs"),
        F.sum("raw_km").alias("raw_total_km"),
        F.sum("total_km").alias("total_km"))
    return per_vessel.filter(F.col("too_fast_legs") > 0)


def track_summary(stitched: DataFrame, invalid_counts: DataFrame) -> DataFrame:
    """Per vessel: report counts, time span, leg outcomes and plausible km.

    ``invalid_counts`` has ``mmsi, n_invalid``; vessels with no valid report are
    left out.
    """
    per_vessel = stitched.groupBy("mmsi").agg(
        F.sum("n_reports").cast("long").alias("n_reports"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("ok").cast("long").alias("ok_legs"),
        (F.sum("zero_dt") + F.sum("too_fast")).cast("long").alias("rejected_legs"),
        F.sum("total_km").alias("total_km"))
    joined = per_vessel.join(invalid_counts,
                             per_vessel["mmsi"].eqNullSafe(invalid_counts["mmsi"]), "left")
    return joined.select(per_vessel["mmsi"], "n_reports",
                         F.coalesce(F.col("n_invalid"), F.lit(0)).cast("long").alias("n_invalid"),
                         "first_ts", "last_ts", "ok_legs", "rejected_legs", "total_km")


def gap_report(valid: DataFrame, keys: Sequence[str] = ("mmsi",),
               unit_seconds: int = DEFAULT_UNIT_SECONDS,
               long_gap_seconds: int = 3600) -> DataFrame:
    """Per vessel with two or more valid reports: its longest silence and long silences.

    Times only, no distances: a window per (key, unit) gives the gaps inside each
    segment, and the segments' first and last times give the gaps between them.
    ``longest_gap_s`` is the largest time between consecutive valid reports;
    ``long_gaps`` counts gaps above ``long_gap_seconds``.
    """
    keys = list(keys)
    rows = valid.select(*keys, "ts").withColumn("unit", F.floor(F.col("ts") / unit_seconds))
    w = Window.partitionBy(*keys, "unit").orderBy("ts")
    rows = rows.withColumn("gap", F.col("ts") - F.lag("ts").over(w))
    segs = rows.groupBy(*keys, "unit").agg(
        F.count(F.lit(1)).alias("n"), F.max("gap").alias("inner_max"),
        F.count_if(F.col("gap") > long_gap_seconds).alias("inner_long"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    across = Window.partitionBy(*keys).orderBy("unit")
    segs = segs.withColumn("crossing", F.col("first_ts") - F.lag("last_ts").over(across))
    per_vessel = segs.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("n_reports"),
        F.max(F.greatest(F.col("inner_max"), F.col("crossing"))).alias("longest_gap_s"),
        (F.sum("inner_long") + F.count_if(F.col("crossing") > long_gap_seconds))
        .cast("long").alias("long_gaps"))
    return per_vessel.filter(F.col("n_reports") >= 2)
