"""Sea traffic from classified legs: register, speeds, trips, density, stops, encounters.

Legs are the rows of :func:`tidemark.operators.tracks.report_legs`.  Every operator
groups by keys that stay small however much one transmitter sends: a vessel's hours,
its distinct speeds within a narrow band, or a grid cell, always combined before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions.geodesic import earth_centred_km, surface_km
from tidemark.operators.components import connected
from tidemark.operators.reports import valid_reports
from tidemark.operators.tracks import report_legs
from tidemark.session import stored

SHIP_KINDS = ("Class A", "Class B")
NO_SPEED = 102.3  # knots that stand for a speed not available
CELLS_PER_DEGREE = 64
KM_PER_DEGREE = 110.5  # no degree of latitude is shorter
SPEED_PERCENTS = (5, 25, 50, 75, 95)

# A cell's row and column in one integer that sorts by row, then column.
_ROW = 1 << 16


def ship_register(reports: DataFrame) -> DataFrame:
    """One row per transmitter: its usual name and types, and how many names it sends.

    Names are compared in upper case without the blanks and ``@`` that pad them; an
    empty one counts as missing.  Of equally frequent values the smallest text wins.
    More than one name suggests that ships share an id.  Rows without an id are left out.
    """
    name = F.nullif(F.upper(F.btrim(F.col("ship_name"), F.lit(" @"))), F.lit(""))
    return (reports.where(F.col("mmsi").isNotNull())
            .select("mmsi", name.alias("ship_name"), "ship_type", "mobile_type")
            .groupBy("mmsi")
            .agg(*[F.mode(c, True).alias(c) for c in ("ship_name", "ship_type", "mobile_type")],
                 F.count_distinct("ship_name").alias("n_names")))


def ship_legs(reports: DataFrame) -> DataFrame:
    """The plausible legs of ships: ids that only ever reported as Class A or B.

    Shore stations, which send most, are dropped before any leg is made.
    """
    is_ship = F.coalesce(F.col("mobile_type").isin(*SHIP_KINDS), F.lit(False))
    ships = reports.groupBy("mmsi").agg(F.bool_and(is_ship).alias("ship")).where("ship").select("mmsi")
    return plausible(report_legs(reports.join(ships, "mmsi", "left_semi")))


def plausible(legs: DataFrame) -> DataFrame:
    """Legs that a vessel can have sailed."""
    return legs.where(F.col("status") == "ok")


def speed_profile(legs: DataFrame) -> DataFrame:
    """Per vessel, the lowest, highest and quantile speeds of its plausible legs.

    A quantile is the smallest speed that at least that share of the legs don't exceed.
    Exact without sorting a vessel's legs in one task: equal speeds are counted first,
    bands of 0.01 km/h are ranked per vessel, then the speeds within each band.
    """
    speeds = (plausible(legs).groupBy("mmsi", "speed_kmh").agg(F.count("*").alias("n"))
              .withColumn("band", F.floor(F.col("speed_kmh") * 100)))
    vessel = Window.partitionBy("vessel")
    bands = (speeds.groupBy(F.col("mmsi").alias("vessel"), F.col("band").alias("of_band"))
             .agg(F.sum("n").alias("in_band"))
             .select("vessel", "of_band", F.sum("in_band").over(vessel).alias("n_legs"),
                     (F.sum("in_band").over(vessel.orderBy("of_band")) - F.col("in_band")).alias("before")))
    within = Window.partitionBy("mmsi", "band").orderBy("speed_kmh")
    ranked = (speeds.join(bands, F.col("mmsi").eqNullSafe(F.col("vessel")) & (F.col("band") == F.col("of_band")))
              .withColumn("reached", F.col("before") + F.sum("n").over(within)))

    def quantile(percent: int) -> Column:
        wanted = percent * F.col("n_legs")
        here = (100 * F.col("reached") >= wanted) & (100 * (F.col("reached") - F.col("n")) < wanted)
        return F.max(F.when(here, F.col("speed_kmh"))).alias(f"p{percent:02}_kmh")

    return ranked.groupBy("mmsi").agg(
        F.max("n_legs").alias("n_legs"), F.min("speed_kmh").alias("min_kmh"),
        *map(quantile, SPEED_PERCENTS), F.max("speed_kmh").alias("max_kmh"))


def trips(legs: DataFrame, moving_kmh: float = 5.0, pause_seconds: int = 3600,
          least_km: float = 1.0) -> DataFrame:
    """The voyage log: a vessel's moving legs, parted where it paused ``pause_seconds``.

    Moving legs that end within one stretch of that length can't have such a pause
    between them, so each stretch is first summed to one row; only those rows are put
    in order per vessel.  Trips shorter than ``least_km`` are left out.
    """
    moving = plausible(legs).where(F.col("speed_kmh") >= moving_kmh)
    start = F.struct(F.col("prev_ts").alias("ts"), F.col("prev_latitude").alias("latitude"),
                     F.col("prev_longitude").alias("longitude"))
    stretches = moving.groupBy("mmsi", F.floor(F.col("ts") / pause_seconds).alias("stretch")).agg(
        F.min(start).alias("start"), F.max(F.struct("ts", "latitude", "longitude")).alias("end"),
        F.sum(F.col("distance_km").cast("double")).alias("km"))
    track = Window.partitionBy("mmsi").orderBy("stretch")
    paused = F.col("start.ts") - F.lag("end.ts").over(track) >= pause_seconds
    numbered = (stretches.withColumn("begins", F.coalesce(paused, F.lit(True)).cast("int"))
                .withColumn("trip", F.sum("begins").over(track)))
    return (numbered.groupBy("mmsi", "trip")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("km").alias("total_km"))
            .where(F.col("total_km") >= least_km)
            .select("mmsi", F.col("start.ts").alias("start_ts"), F.col("end.ts").alias("end_ts"),
                    F.col("start.latitude").alias("start_latitude"),
                    F.col("start.longitude").alias("start_longitude"),
                    F.col("end.latitude").alias("end_latitude"),
                    F.col("end.longitude").alias("end_longitude"), "total_km"))


def snapshots(legs: DataFrame, every_seconds: int = 600) -> DataFrame:
    """Where every vessel was at each full ``every_seconds``, on its way along a plausible leg.

    Positions run evenly in time from the previous fix to the leg's own, the shorter way
    round the earth (eastwards if both are equal), with 180 degrees given as -180.
    ``leg_s`` is the time between the two fixes, to tell positions in long silences apart.
    """
    first = (F.floor(F.col("prev_ts") / every_seconds) + 1) * every_seconds
    last = F.floor(F.col("ts") / every_seconds) * every_seconds
    taken = (plausible(legs).where(first <= last)
             .select("*", F.explode(F.sequence(first, last, F.lit(every_seconds).cast("bigint"))).alias("snapshot_ts")))
    lat, lon, old_lat, old_lon = (F.col(c).cast("double") for c in ("latitude", "longitude", "prev_latitude", "prev_longitude"))
    share = (F.col("snapshot_ts") - F.col("prev_ts")) / F.col("dt_s")
    east = F.when(lon - old_lon > 180, lon - old_lon - 360).when(lon - old_lon <= -180, lon - old_lon + 360).otherwise(lon - old_lon)
    arrived = F.col("snapshot_ts") == F.col("ts")
    at = F.when(arrived, lon).otherwise(old_lon + east * share)
    return taken.select(
        "mmsi", "snapshot_ts", F.when(arrived, lat).otherwise(old_lat + (lat - old_lat) * share).alias("latitude"),
        F.when(at >= 180, at - 360).when(at < -180, at + 360).otherwise(at).alias("longitude"), F.col("dt_s").alias("leg_s"))


def _cell(degrees: str) -> Column:
    return F.floor(F.col(degrees).cast("double") * CELLS_PER_DEGREE).cast("int")


def traffic_density(legs: DataFrame) -> DataFrame:
    """Vessels and km sailed per grid cell; a leg counts where it ends."""
    return (plausible(legs)
            .groupBy(_cell("latitude").alias("cell_lat"), _cell("longitude").alias("cell_lon"), "mmsi")
            .agg(F.sum(F.col("distance_km").cast("double")).alias("km"))
            .groupBy("cell_lat", "cell_lon")
            .agg(F.count("*").alias("n_vessels"), F.sum("km").alias("total_km")))


def stop_areas(legs: DataFrame, resting_kmh: float = 2.0) -> DataFrame:
    """Harbours and anchorages: touching grid cells in which vessels lie still.

    Cells touch at sides and corners, but not across the antimeridian.  An area is named
    by its smallest cell.  Only sums per cell and vessel are linked, never single legs.
    """
    south, west = 90 * CELLS_PER_DEGREE, 180 * CELLS_PER_DEGREE
    cell = (_cell("latitude") + south).cast("long") * _ROW + _cell("longitude") + west
    stays = stored(plausible(legs).where(F.col("speed_kmh") < resting_kmh).groupBy(cell.alias("cell"), "mmsi").agg(
        F.count("*").alias("legs"), F.sum("dt_s").alias("stay_s"),
        F.sum(F.col("latitude").cast("double")).alias("lat"),
        F.sum(F.col("longitude").cast("double")).alias("lon")))
    cells = stays.select("cell").distinct()
    next_cells = F.explode(F.array(*[F.col("cell") + step for step in (1, _ROW - 1, _ROW, _ROW + 1)]))
    links = cells.select("cell", next_cells.alias("other")).join(
        cells.select(F.col("cell").alias("other")), "other", "left_semi")
    areas = cells.join(connected(links.select("cell", "other")).withColumnRenamed("node", "cell"), "cell", "left")
    sums = [F.sum(c).alias(c) for c in ("legs", "stay_s", "lat", "lon")]
    placed = stays.join(areas.select("cell", F.coalesce("component", "cell").alias("area")), "cell")
    per_area = placed.groupBy("area", "mmsi").agg(*sums).groupBy("area").agg(F.count("*").alias("n_vessels"), *sums)
    sizes = areas.groupBy(F.coalesce("component", "cell").alias("area")).agg(F.count("*").alias("n_cells"))
    return per_area.join(sizes, "area").select(
        (F.floor(F.col("area") / _ROW) - south).cast("int").alias("cell_lat"),
        (F.col("area") % _ROW - west).cast("int").alias("cell_lon"),
        "n_cells", "n_vessels", "stay_s",
        (F.col("lat") / F.col("legs")).alias("latitude"), (F.col("lon") / F.col("legs")).alias("longitude"))


def _meeting_places(fixes: DataFrame, within_km: float, within_seconds: int) -> tuple[DataFrame, DataFrame]:
    """The cell and span of each fix, and all those in which a fix up to that much later can lie near it.

    Cells are parts of equal rows of latitude, spans three times ``within_seconds``.  The
    first table has the columns mmsi, ts, x, y and z with ``_a`` at their end.
    """
    span, height = 3 * within_seconds, 2 * within_km / KM_PER_DEGREE
    reach = 1.001 * within_km  # a hair more, as rounding must not part two fixes
    places = ["mmsi", "ts", "x", "y", "z"]
    # Fewer cells towards the poles; by plain arithmetic, so that all tasks get the same number.
    cells = F.greatest(F.lit(1), F.floor((1 - (F.col("row") * height / 90) ** 2) * (20000 / within_km)))

    def row(moved: float = 0) -> Column:
        return F.floor((F.col("latitude") + moved) / height).cast("int")

    def column(moved: Column | float = 0) -> Column:
        return F.floor((F.col("longitude") + moved) / 360 * cells).cast("int")

    def ring(place: Column) -> Column:
        return F.pmod(place, cells).cast("int").alias("cell")

    home = fixes.withColumn("row", row()).select(
        *[F.col(c).alias(f"{c}_a") for c in places], "row", ring(column()), F.floor(F.col("ts") / span).alias("span"))
    from_axis = F.sqrt(F.col("x") ** 2 + F.col("y") ** 2)
    aside = F.when(from_axis > reach, F.degrees(F.asin(reach / from_axis))).otherwise(180)
    rows = F.sequence(row(-reach / KM_PER_DEGREE), row(reach / KM_PER_DEGREE))
    columns = F.sequence(column(-aside), F.least(column(aside), column(-aside) + cells - 1).cast("int"))
    spans = F.sequence(F.floor(F.col("ts") / span), F.floor((F.col("ts") + within_seconds) / span))
    spread = (fixes.withColumn("row", F.explode(rows)).withColumn("column", F.explode(columns))
              .select(*places, "row", ring(F.col("column")), F.explode(spans).alias("span")))
    return home, spread


def encounters(legs: DataFrame, within_km: float = 1.0, within_seconds: int = 60) -> DataFrame:
    """Pairs of vessels whose fixes came near each other in place and time.

    The later fix of a meeting stays in its own cell of the sea and span of time, the earlier
    one is copied to all that it reaches, also across the antimeridian and the poles.  Results
    are combined per pair before they are shuffled.
    """
    x, y, z = earth_centred_km(F.col("latitude"), F.col("longitude"))
    degrees = [F.col(c).cast("double").alias(c) for c in ("latitude", "longitude")]
    fixes = plausible(legs).select("mmsi", "ts", x.alias("x"), y.alias("y"), z.alias("z"), *degrees)
    home, spread = _meeting_places(fixes, within_km, within_seconds)
    chord = F.sqrt(sum((F.col(c) - F.col(f"{c}_a")) ** 2 for c in ("x", "y", "z")))
    return (home.join(spread, ["row", "cell", "span"])
            .where((F.col("mmsi_a") != F.col("mmsi")) & (F.col("ts_a") - F.col("ts")).between(0, within_seconds)
                   & (surface_km(chord) <= within_km))
            .groupBy(F.least("mmsi_a", "mmsi").alias("mmsi_a"), F.greatest("mmsi_a", "mmsi").alias("mmsi_b"))
            .agg(F.min("ts").alias("first_ts"), F.max("ts_a").alias("last_ts"), F.min(surface_km(chord)).alias("min_km")))


def infer_status(reports: DataFrame, unknown: str = "Unknown value") -> DataFrame:
    """What every ship was doing at each valid report, told from its speed.

    Adds ``predicted_status``: of the statuses that other vessels send at about the same
    speed (in steps of half a knot up to ten), the most frequent one; at a speed that no
    other vessel with a status had, their most frequent one of all.  A vessel's own
    statuses are taken off the totals again, so they never count for itself.  Equal counts
    go to the greater text; without any status of other vessels the prediction is null.
    Only counts per vessel, speed and status are joined and compared, never single reports.
    """
    every_speed, no_speed = F.lit(-2), -1
    knots = F.when((F.col("sog") >= 0) & (F.col("sog") < NO_SPEED), F.col("sog"))
    band = F.coalesce(F.least(F.floor(2 * knots), F.lit(20)), F.lit(no_speed)).cast("int")
    ships = valid_reports(reports.where(F.col("mmsi").isNotNull() & F.col("mobile_type").isin(*SHIP_KINDS))).select(
        "mmsi", "ts", "latitude", "longitude", "nav_status", band.alias("band"))
    counts = ships.groupBy("mmsi", "band", "nav_status").agg(F.count("*").alias("n"))
    levels = F.explode(F.array("band", every_speed)).alias("level")
    own = (counts.where(F.col("nav_status") != unknown).select("mmsi", F.col("nav_status").alias("status"), "n", levels)
           .groupBy("mmsi", "level", "status").agg(F.sum("n").alias("own")))
    totals = own.groupBy("level", "status").agg(F.sum("own").alias("total"))
    others = F.col("total") - F.coalesce("own", F.lit(0))
    best = F.max_by("status", F.struct(F.col("level") != every_speed, others, F.col("status")))
    guesses = (counts.select("mmsi", "band").distinct().select("mmsi", "band", levels).join(totals, "level")
               .join(own, ["mmsi", "level", "status"], "left").where(others > 0)
               .groupBy("mmsi", "band").agg(best.alias("predicted_status")))
    return ships.join(guesses, ["mmsi", "band"], "left").drop("band")
