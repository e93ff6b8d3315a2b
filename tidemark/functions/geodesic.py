"""Distances on the WGS-84 ellipsoid as native Spark expressions.

:func:`with_geodesic_km` adds the length of the shortest path between two positions
to a DataFrame.  It is Vincenty's inverse method (1975) unrolled into a
chain of projections, so it runs inside whole-stage code generation with no Python
worker.  Each iteration is its own level of a nested ``SELECT`` because one nested
expression would grow exponentially with the iteration count.

Vincenty's longitude iteration does not converge for nearly antipodal points.  Rows
whose iteration has not settled fall back to a bisection on the starting azimuth,
following the canonical set-up of Karney (Algorithms for geodesics, J. Geodesy 2013):
with the first point south of the equator and the nearer one to it, the longitude
reached is an increasing function of the azimuth on [0, pi].  The bisection is a SQL
``aggregate`` evaluated only under that ``when`` branch, so ordinary rows never pay
for it.  Both paths share Vincenty's series for the longitude correction and the
arc length, which are accurate to well under a millimetre.

:func:`with_spherical_km_approx` is the cheaper screening distance: Lambert's
flattening correction of the great-circle distance on reduced latitudes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

# WGS-84: equatorial radius in km and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563
WGS84_B_KM = WGS84_A_KM * (1 - WGS84_F)
_EP2 = (WGS84_A_KM ** 2 - WGS84_B_KM ** 2) / WGS84_B_KM ** 2

# Enough for every leg of the AIS tables to settle to 1e-12 rad with one to spare;
# rows that have not settled take the exact fallback, so results never depend on it.
_VINCENTY_ITERATIONS = 6
_CONVERGED = 1e-12
_BISECTIONS = 64
_P = "__geo_"


def _normalized_dlon_rad(lon1: Column, lon2: Column) -> Column:
    d = lon2.cast("double") - lon1.cast("double")
    d = F.when(d > 180.0, d - 360.0).when(d < -180.0, d + 360.0).otherwise(d)
    return F.radians(d)


def _reduced_sin(lat: Column) -> Column:
    s = (1 - WGS84_F) * F.sin(F.radians(lat.cast("double")))
    c = F.cos(F.radians(lat.cast("double")))
    return s / F.sqrt(s * s + c * c)


def _reduced_cos(lat: Column) -> Column:
    s = (1 - WGS84_F) * F.sin(F.radians(lat.cast("double")))
    c = F.cos(F.radians(lat.cast("double")))
    return c / F.sqrt(s * s + c * c)


def _c(name: str) -> Column:
    return F.col(_P + name)


def _arc_km(sig: Column, sin_sig: Column, cos_sig: Column, cos2_alpha: Column,
            cos_2sm: Column) -> Column:
    """Vincenty's series for the ellipsoidal length of an auxiliary-sphere arc."""
    u2 = cos2_alpha * _EP2
    a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    d_sig = b * sin_sig * (cos_2sm + b / 4 * (
        cos_sig * (-1 + 2 * cos_2sm * cos_2sm)
        - b / 6 * cos_2sm * (-3 + 4 * sin_sig * sin_sig) * (-3 + 4 * cos_2sm * cos_2sm)))
    return WGS84_B_KM * a * (sig - d_sig)


def _vincenty_km(tag: str) -> Column:
    ss = _c("ss" + tag)
    return F.when(ss == 0, F.lit(0.0)).otherwise(
        _arc_km(_c("sg" + tag), ss, _c("cs" + tag), _c("c2a" + tag), _c("c2m" + tag)))


def _azimuth_geometry(salp1: Column, calp1: Column):
    """Arc and longitude reached on the auxiliary sphere for a starting azimuth.

    Canonical set-up: point 1 has reduced latitude sb1 <= 0 and |sb2| <= |sb1|; the
    arc runs to the first crossing of latitude 2 heading north.  The sine/cosine
    pairs only enter ``atan2``, so they need no normalising.
    """
    sb1, cb1, sb2, cb2 = _c("sb1"), _c("cb1"), _c("sb2"), _c("cb2")
    salp0 = salp1 * cb1
    cos2_alpha = calp1 * calp1 + (salp1 * sb1) * (salp1 * sb1)
    csig1 = calp1 * cb1
    calp2 = F.when((cb2 != cb1) | (F.abs(sb2) != -sb1),
                   F.sqrt(csig1 * csig1 + (cb2 - cb1) * (cb2 + cb1)) / cb2
                   ).otherwise(F.abs(calp1))
    csig2 = calp2 * cb2
    sig12 = F.atan2(F.greatest(F.lit(0.0), csig1 * sb2 - sb1 * csig2), csig1 * csig2 + sb1 * sb2)
    omg12 = F.atan2(F.greatest(F.lit(0.0), csig1 * salp0 * sb2 - salp0 * sb1 * csig2),
                    csig1 * csig2 + salp0 * salp0 * sb1 * sb2)
    cos_2sm = F.cos(2 * F.atan2(sb1, csig1) + sig12)
    c = WGS84_F / 16 * cos2_alpha * (4 + WGS84_F * (4 - 3 * cos2_alpha))
    lam12 = omg12 - (1 - c) * WGS84_F * salp0 * (
        sig12 + c * F.sin(sig12) * (cos_2sm + c * F.cos(sig12) * (-1 + 2 * cos_2sm * cos_2sm)))
    return lam12, sig12, cos2_alpha, cos_2sm


def _bisection_alpha1() -> Column:
    """Starting azimuth found by bisection; for nearly antipodal points."""
    target = _c("lam_abs")

    def step(acc, _i):
        mid = (acc["lo"] + acc["hi"]) / 2
        lam12 = _azimuth_geometry(F.sin(mid), F.cos(mid))[0]
        return F.when(lam12 < target, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))
                      ).otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi")))

    start = F.struct(F.lit(0.0).alias("lo"), F.lit(math.pi).alias("hi"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(_BISECTIONS)), start, step)
    return (found["lo"] + found["hi"]) / 2


def _vincenty_iterations(df: DataFrame, n: int) -> DataFrame:
    """Run ``n`` Vincenty iterations and the final arc stage as one nested SQL query.

    Each iteration is three nested ``SELECT``s (arc, azimuth, next longitude), so no
    expression is repeated across levels; one statement is analysed once, which is
    much cheaper than one DataFrame call per level.

    Spark generates one method for all levels up to the next lambda, and the JVM compiles
    none above 8000 bytes.  So every second iteration states one short term as a lambda.
    """
    f = repr(WGS84_F) + "D"
    g = _P
    fixed = [c for c in df.columns if not c.startswith(g + "lam")]
    quoted = ", ".join(f"`{c}`" for c in fixed)
    q = "SELECT * FROM {df}"

    def arc(lam, t):
        return (f"sqrt(({g}cu2 * sin({lam})) * ({g}cu2 * sin({lam})) + "
                f"({g}cu1 * {g}su2 - {g}su1 * {g}cu2 * cos({lam})) * "
                f"({g}cu1 * {g}su2 - {g}su1 * {g}cu2 * cos({lam}))) AS {g}ss{t}, "
                f"{g}su1 * {g}su2 + {g}cu1 * {g}cu2 * cos({lam}) AS {g}cs{t}, "
                f"sin({lam}) AS {g}sl{t}")

    def azimuth(t):
        sa = (f"(CASE WHEN {g}ss{t} = 0 THEN 0D "
              f"ELSE {g}cu1 * {g}cu2 * {g}sl{t} / {g}ss{t} END)")
        c2a = f"(1D - {sa} * {sa})"
        return (f"{sa} AS {g}sa{t}, atan2({g}ss{t}, {g}cs{t}) AS {g}sg{t}, {c2a} AS {g}c2a{t}, "
                f"CASE WHEN {c2a} = 0 THEN 0D ELSE {g}cs{t} - 2D * {g}su1 * {g}su2 / {c2a} END "
                f"AS {g}c2m{t}")

    for i in range(n):
        lam, t = f"{g}lam{i}", str(i)
        q = f"SELECT {quoted}, {lam}, {arc(lam, t)} FROM ({q})"
        q = f"SELECT *, {azimuth(t)} FROM ({q})"
        c = f"({f} / 16D * {g}c2a{t} * (4D + {f} * (4D - 3D * {g}c2a{t})))"
        if i % 2:
            c = f"transform(array({g}c2a{t}), x -> {f} / 16D * x * (4D + {f} * (4D - 3D * x)))[0]"
        nxt = (f"{g}L + (1D - {c}) * {f} * {g}sa{t} * ({g}sg{t} + {c} * {g}ss{t} * "
               f"({g}c2m{t} + {c} * {g}cs{t} * (-1D + 2D * {g}c2m{t} * {g}c2m{t})))")
        q = f"SELECT {quoted}, {nxt} AS {g}lam{i + 1}, {lam} AS {g}prev_lam FROM ({q})"
    last = f"{g}lam{n}"
    q = f"SELECT {quoted}, {last}, {g}prev_lam, {arc(last, 'f')} FROM ({q})"
    q = f"SELECT *, {azimuth('f')} FROM ({q})"
    return df.sparkSession.sql(q, df=df)


def with_geodesic_km(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                     out: str) -> DataFrame:
    """Add ``out``: the WGS-84 geodesic distance in km between two positions.

    Inputs are degrees (float or double; float32 values are taken exactly).  A NULL
    coordinate gives NULL; equal points give 0.  Symmetric, correct across the
    antimeridian, at the poles and for nearly antipodal points.

    The result can be filtered and joined on like any other column.
    """
    cols = df.columns
    staged = df.withColumns({
        _P + "L": _normalized_dlon_rad(F.col(lon1), F.col(lon2)),
        _P + "su1": _reduced_sin(F.col(lat1)), _P + "cu1": _reduced_cos(F.col(lat1)),
        _P + "su2": _reduced_sin(F.col(lat2)), _P + "cu2": _reduced_cos(F.col(lat2)),
    })
    staged = _vincenty_iterations(staged.withColumn(_P + "lam0", _c("L")),
                                  _VINCENTY_ITERATIONS)
    n = _VINCENTY_ITERATIONS
    last, before = _c(f"lam{n}"), _c("prev_lam")
    converged = (F.abs(last - before) <= _CONVERGED) & (F.abs(last) <= math.pi)
    # Canonical set-up for the fallback: |lat1| >= |lat2|, lat1 <= 0, dlon in [0, pi].
    a1 = F.abs(F.col(lat1).cast("double"))
    a2 = F.abs(F.col(lat2).cast("double"))
    swap = a1 < a2
    p1 = F.when(swap, F.col(lat2)).otherwise(F.col(lat1)).cast("double")
    p2 = F.when(swap, F.col(lat1)).otherwise(F.col(lat2)).cast("double")
    flip = F.when(p1 > 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    staged = staged.withColumns({
        _P + "ok": converged,
        _P + "lam_abs": F.abs(_c("L")),
        _P + "q1": p1 * flip, _P + "q2": p2 * flip,
    })
    staged = staged.withColumns({
        _P + "sb1": F.least(_reduced_sin(_c("q1")), F.lit(-1e-300)),
        _P + "cb1": _reduced_cos(_c("q1")),
        _P + "sb2": _reduced_sin(_c("q2")), _P + "cb2": _reduced_cos(_c("q2")),
    })
    staged = staged.withColumn(
        _P + "alpha1", F.when(~_c("ok"), _bisection_alpha1()))
    staged = staged.withColumns({_P + "sa1": F.sin(_c("alpha1")), _P + "ca1": F.cos(_c("alpha1"))})
    _, sig12, cos2_alpha, cos_2sm = _azimuth_geometry(_c("sa1"), _c("ca1"))
    staged = staged.withColumns({_P + "sig": sig12, _P + "c2a": cos2_alpha, _P + "c2sm": cos_2sm})
    fallback = _arc_km(_c("sig"), F.sin(_c("sig")), F.cos(_c("sig")), _c("c2a"), _c("c2sm"))
    km = F.when(_c("ok"), _vincenty_km("f")).otherwise(fallback)
    # A one-row table function: the optimizer can't substitute the chain into later filters.
    return staged.select(*[F.col(c) for c in cols], F.inline(F.array(F.struct(km.alias(out)))))


def spherical_km_approx(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Lambert's approximation of the ellipsoidal distance, in km.

    The central angle is the haversine on reduced latitudes; Lambert's correction adds
    the first-order flattening term.  Equal points give exactly 0, and the terms whose
    denominators vanish (equal or antipodal points) are dropped.
    """
    b1 = F.atan((1 - WGS84_F) * F.tan(F.radians(lat1.cast("double"))))
    b2 = F.atan((1 - WGS84_F) * F.tan(F.radians(lat2.cast("double"))))
    dl = _normalized_dlon_rad(lon1, lon2)
    h = F.sin((b2 - b1) / 2) ** 2 + F.cos(b1) * F.cos(b2) * F.sin(dl / 2) ** 2
    sig = 2 * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
    p, q = (b1 + b2) / 2, (b2 - b1) / 2
    cos_half = F.cos(sig / 2) ** 2
    sin_half = F.sin(sig / 2) ** 2
    x = F.when(cos_half > 1e-12, (sig - F.sin(sig)) * F.sin(p) ** 2 * F.cos(q) ** 2 / cos_half
               ).otherwise(F.lit(0.0))
    y = F.when(sin_half > 0, (sig + F.sin(sig)) * F.cos(p) ** 2 * F.sin(q) ** 2 / sin_half
               ).otherwise(F.lit(0.0))
    return F.when(sig == 0, F.lit(0.0)).otherwise(WGS84_A_KM * (sig - WGS84_F / 2 * (x + y)))


def earth_centred_km(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """A surface position as x, y and z in km from the Earth's centre.

    Near positions have near coordinates everywhere, also at the poles and on both sides
    of the antimeridian, so a plain grid of cubes finds neighbours.
    """
    lat, lon = F.radians(lat.cast("double")), F.radians(lon.cast("double"))
    e2 = WGS84_F * (2 - WGS84_F)
    normal = WGS84_A_KM / F.sqrt(1 - e2 * F.sin(lat) ** 2)
    return (normal * F.cos(lat) * F.cos(lon), normal * F.cos(lat) * F.sin(lon),
            normal * (1 - e2) * F.sin(lat))


def surface_km(chord: Column) -> Column:
    """The distance along the surface of positions a straight ``chord`` of a few km apart.

    Up to 10 km within a millimetre of the ellipsoidal distance.
    """
    return chord + chord ** 3 / (24 * WGS84_A_KM ** 2)
