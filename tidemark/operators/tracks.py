"""Track analytics: pair consecutive fixes, measure legs, total and rank vessels.

A *track* is the valid reports of one key (by default the MMSI, compared as exact
text, with NULL forming one track) ordered by time, then latitude, then longitude.
Reports equal in all three are interchangeable, so every result is determined.

Skew.  One transmitter may send a large share of all reports (a shore base station
does).  A window partitioned by the track key alone would sort that whole track in
one task, so tracks are cut into time buckets: the window runs per (key, bucket),
which spreads a hot key over many tasks, and the first report of each bucket takes
the last report of the previous non-empty bucket as its predecessor.  Those bucket
ends are one row per (key, bucket), a small table that is joined back without
reshuffling the reports, which are already partitioned by (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions.geodesic import spherical_km_approx, with_geodesic_km
from tidemark.operators.reports import valid_reports

SPEED_LIMIT_KMH = 107.0
DEFAULT_BUCKET_SECONDS = 3600

_TK, _BUCKET, _NEXT = "__track", "__bucket", "__next_ts"


def previous_fix(valid: DataFrame, keys: Sequence[str] = ("mmsi",),
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``prev_ts``, ``prev_latitude`` and ``prev_longitude`` to each valid report.

    ``valid`` needs ``ts`` (epoch seconds), ``latitude``, ``longitude`` and the key
    columns; other columns pass through.  The predecessor is the report before it in
    its track's (ts, latitude, longitude) order, NULL for a track's first report.
    """
    keyed = (valid.withColumn(_TK, F.struct(*[F.col(k) for k in keys]))
             .withColumn(_BUCKET, F.floor(F.col("ts") / bucket_seconds)))
    within = Window.partitionBy(_TK, _BUCKET).orderBy("ts", "latitude", "longitude")
    rows = keyed.withColumns({
        "prev_ts": F.lag("ts").over(within),
        "prev_latitude": F.lag("latitude").over(within),
        "prev_longitude": F.lag("longitude").over(within),
        _NEXT: F.lead("ts").over(within),
    })
    across = Window.partitionBy(_TK).orderBy(_BUCKET)
    carry = (rows.filter(F.col(_NEXT).isNull())
             .select(_TK, F.lead(_BUCKET).over(across).alias(_BUCKET),
                     F.col("ts").alias("__carry_ts"), F.col("latitude").alias("__carry_lat"),
                     F.col("longitude").alias("__carry_lon"))
             .filter(F.col(_BUCKET).isNotNull()))
    joined = rows.join(carry, [_TK, _BUCKET], "left")
    first_in_bucket = F.col("prev_ts").isNull()
    out = joined.withColumns({
        "prev_ts": F.when(first_in_bucket, F.col("__carry_ts")).otherwise(F.col("prev_ts")),
        "prev_latitude": F.when(first_in_bucket, F.col("__carry_lat"))
                          .otherwise(F.col("prev_latitude")),
        "prev_longitude": F.when(first_in_bucket, F.col("__carry_lon"))
                           .otherwise(F.col("prev_longitude")),
    })
    return out.drop(_TK, _BUCKET, _NEXT, "__carry_ts", "__carry_lat", "__carry_lon")


def with_leg_distance(legs: DataFrame, out: str = "raw_km") -> DataFrame:
    """Add the ellipsoidal distance from the previous fix, NULL on a track's first row."""
    return with_geodesic_km(legs, "prev_latitude", "prev_longitude", "latitude", "longitude", out)


def with_leg_speed(legs: DataFrame) -> DataFrame:
    """Add ``dt_s`` and ``speed_kmh`` = raw_km / dt_s * 3600 (NULL when dt_s is 0)."""
    dt = F.col("ts") - F.col("prev_ts")
    return legs.withColumns({
        "dt_s": dt,
        "speed_kmh": F.when(dt != 0, F.col("raw_km") / dt * 3600),
    })


def classify_legs(legs: DataFrame, limit_kmh: float = SPEED_LIMIT_KMH) -> DataFrame:
    """Add ``status`` and ``distance_km`` (float32) to measured legs.

    The first rule that applies: 'first' without a predecessor, 'zero_dt' when no
    time passed, 'too_fast' above ``limit_kmh`` (the limit itself passes), else 'ok'.
    Only 'ok' legs keep their distance; a rejected report still starts the next leg.
    """
    status = (F.when(F.col("prev_ts").isNull(), F.lit("first"))
              .when(F.col("dt_s") == 0, F.lit("zero_dt"))
              .when(F.col("raw_km") / F.col("dt_s") * 3600 > limit_kmh, F.lit("too_fast"))
              .otherwise(F.lit("ok")))
    return (legs.withColumn("status", status)
            .withColumn("distance_km",
                        F.when(F.col("status") == "ok", F.col("raw_km"))
                        .otherwise(F.lit(0.0)).cast("float")))


def plausible_legs(valid: DataFrame, keys: Sequence[str] = ("mmsi",),
                   limit_kmh: float = SPEED_LIMIT_KMH,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every valid report as a classified leg: pairing, distance, speed and status."""
    legs = previous_fix(valid, keys, bucket_seconds)
    return classify_legs(with_leg_speed(with_leg_distance(legs)), limit_kmh)


def report_legs(reports: DataFrame, keys: Sequence[str] = ("mmsi",),
                limit_kmh: float = SPEED_LIMIT_KMH,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Raw reports to classified legs: validate, then :func:`plausible_legs`."""
    cols = list(dict.fromkeys([*keys, "ts", "latitude", "longitude"]))
    valid = valid_reports(reports).select(*cols)
    return plausible_legs(valid, keys, limit_kmh, bucket_seconds)


def total_distance(legs: DataFrame, keys: Sequence[str] = ("mmsi",)) -> DataFrame:
    """Plausible km per track key: the float32 leg distances summed as doubles."""
    return legs.groupBy(*keys).agg(F.sum(F.col("distance_km").cast("double")).alias("total_km"))


def top_k_vessels(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest totals, ranked 1..k; ties go to the smaller mmsi, NULL last.

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject): each task
    keeps only its best k rows, so nothing but k rows per task crosses the network.
    """
    best = totals.orderBy(F.col("total_km").desc(), F.col("mmsi").asc_nulls_last()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_km").desc(),
                                              F.col("mmsi").asc_nulls_last()))
    return best.select(rank.cast("int").alias("rank"), "mmsi", "total_km")


def longest(totals: DataFrame) -> DataFrame:
    """The single vessel with the largest total; empty when there is none."""
    return (totals.orderBy(F.col("total_km").desc(), F.col("mmsi").asc_nulls_last())
            .limit(1).select("mmsi", "total_km"))


def longest_per_group(totals: DataFrame, group: str) -> DataFrame:
    """Per ``group`` value, the mmsi with the largest total (ties: smaller mmsi, NULL last).

    One ``min_by`` aggregate over the ordering (-total, mmsi is NULL, mmsi): partial
    aggregation leaves one candidate per group and task before the shuffle, so no
    group is gathered whole in one task and no join is needed.
    """
    order = F.struct((-F.col("total_km")).alias("t"), F.col("mmsi").isNull().alias("n"),
                     F.col("mmsi").alias("m"))
    best = totals.groupBy(group).agg(F.min_by(F.struct("mmsi", "total_km"), order).alias("b"))
    return best.select(group, F.col("b.mmsi").alias("mmsi"), F.col("b.total_km").alias("total_km"))


def with_spherical_approx(legs: DataFrame, out: str = "approx_km") -> DataFrame:
    """Add Lambert's approximate leg length, a cheap screening distance."""
    return legs.withColumn(out, spherical_km_approx(
        F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude")))
