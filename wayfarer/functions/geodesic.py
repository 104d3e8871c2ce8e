"""Distances on the WGS84 ellipsoid.

`add_distance` runs Vincenty's inverse formulae (Survey Review, 1975) as a
vectorised numpy kernel over Arrow batches, iterating each pair until it
converges.  The distance leaves through `explode(array(...))`, a generator
that no filter on its output can be pushed through, so a later filter on the
distance never re-evaluates the kernel.  Cheap filters (cell join, bounding
box) belong before the call, so only candidate pairs reach the kernel.

`nearest_arc` measures from a point to the nearest of some great-circle arcs: it finds the
closest point of each arc on the unit sphere, clamps it to the arc's ends and
measures to it on the ellipsoid.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

# WGS84 semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

# Lower bounds on metres per degree, used to bound search boxes: one degree
# of latitude is at least 110,574 m, and one degree of longitude at
# latitude phi is at least 111,319.49 * cos(phi) m.
METRES_PER_DEG_LAT_MIN = 110574.0
METRES_PER_DEG_LON_EQUATOR = 111319.49

def vincenty_inverse(lat1, lon1, lat2, lon2, tol: float = 1e-12, max_iter: int = 200):
    """Vincenty's inverse formulae on WGS84 for numpy arrays of degrees.

    Returns metres as a float array; NaN where an input is NaN or where the
    iteration has not settled within `max_iter` steps (nearly antipodal
    points).  Coincident points give 0.  Every pair iterates until its own
    longitude on the auxiliary sphere moves by less than `tol` radians.
    """
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    rad = np.pi / 180.0
    L = (np.mod(lon2 - lon1 + 540.0, 360.0) - 180.0) * rad
    U1 = np.arctan((1 - f) * np.tan(lat1 * rad))
    U2 = np.arctan((1 - f) * np.tan(lat2 * rad))
    sU1, cU1, sU2, cU2 = np.sin(U1), np.cos(U1), np.sin(U2), np.cos(U2)
    lam = L.copy()
    done = np.zeros(L.shape, dtype=bool)
    ss = cs = sig = c2a = c2sm = np.zeros(L.shape)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(max_iter):
            sl, cl = np.sin(lam), np.cos(lam)
            ss = np.sqrt((cU2 * sl) ** 2 + (cU1 * sU2 - sU1 * cU2 * cl) ** 2)
            cs = sU1 * sU2 + cU1 * cU2 * cl
            sig = np.arctan2(ss, cs)
            sa = np.where(ss == 0, 0.0, cU1 * cU2 * sl / ss)
            c2a = 1 - sa * sa
            c2sm = np.where(c2a == 0, 0.0, cs - 2 * sU1 * sU2 / c2a)
            C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
            new = L + (1 - C) * f * sa * (sig + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm * c2sm)))
            done = np.abs(new - lam) <= tol
            lam = new
            if done.all():
                break
        sl, cl = np.sin(lam), np.cos(lam)
        ss = np.sqrt((cU2 * sl) ** 2 + (cU1 * sU2 - sU1 * cU2 * cl) ** 2)
        cs = sU1 * sU2 + cU1 * cU2 * cl
        sig = np.arctan2(ss, cs)
        sa = np.where(ss == 0, 0.0, cU1 * cU2 * sl / ss)
        c2a = 1 - sa * sa
        c2sm = np.where(c2a == 0, 0.0, cs - 2 * sU1 * sU2 / c2a)
        u2 = c2a * (a * a - b * b) / (b * b)
        A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
        B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
        ds = B * ss * (c2sm + B / 4 * (cs * (-1 + 2 * c2sm * c2sm)
                                       - B / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
        dist = b * A * (sig - ds)
    dist = np.where(ss == 0, 0.0, dist)
    return np.where(done | (ss == 0), dist, np.nan)


@F.pandas_udf(DoubleType())
def _geodesic_metres(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    d = vincenty_inverse(lat1.to_numpy(dtype=float, na_value=np.nan), lon1.to_numpy(dtype=float, na_value=np.nan),
                         lat2.to_numpy(dtype=float, na_value=np.nan), lon2.to_numpy(dtype=float, na_value=np.nan))
    return pd.Series(pd.array(np.where(np.isnan(d), None, d).tolist(), dtype="Float64")) if np.isnan(d).any() \
        else pd.Series(d)


def geodesic_metres(lat1, lon1, lat2, lon2) -> Column:
    """Column: WGS84 geodesic distance in metres (NULL for nearly antipodal
    points, where the iteration does not settle)."""
    return _geodesic_metres(*[F.col(c) if isinstance(c, str) else c for c in (lat1, lon1, lat2, lon2)])


def add_distance(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                 out: str = "dist_m", nearest: tuple[str, int] | None = None) -> DataFrame:
    """Add the WGS84 geodesic distance in metres between two points.

    The distance is a numeric kernel run over Arrow batches of rows (one
    vectorised numpy pass per batch), with each pair iterated to
    convergence.  Written as column expressions the unrolled iterations
    exceed the size of one compiled method and fall back to interpreted
    evaluation, which is far slower.  Callers apply their cheap filters
    (cell join, bounding box) first, so only candidate pairs reach it.

    `nearest` is a key column and a number k, where only the k nearest pairs of each key are
    wanted.  Pairs that k others of their batch beat clearly then get NULL.  Joined pairs of a
    key come one after the other, so most can be dropped here and need not be sorted.
    """
    keep = [c for c in df.columns if c != out]
    d = _near_metres(nearest[1])(nearest[0], lat1, lon1, lat2, lon2) if nearest else geodesic_metres(lat1, lon1, lat2, lon2)
    return df.select(*keep, F.explode(F.array(d)).alias(out))


def nearest_in_batch(key, distance, k: int):
    """Which pairs of a batch can be among the k nearest of their key: those with fewer than k
    pairs of the same key that are over a centimetre nearer.  For arrays; key can be of any type."""
    group = pd.factorize(key)[0]
    order = np.lexsort((distance, group))
    first = np.searchsorted(group[order], group)
    kth = np.minimum(first + k - 1, len(order) - 1)
    # A key with fewer than k pairs ends before its k-th, and keeps all.
    full = group[order][kth] == group
    return ~(full & (distance > distance[order][kth] + 0.01))


def _near_metres(k: int):
    """As `geodesic_metres`, with the key of each pair in front: NULL for pairs that are not
    among the k nearest of their key."""
    @F.pandas_udf(DoubleType())
    def near_metres(key: pd.Series, lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
        d = vincenty_inverse(*[x.to_numpy(dtype=float, na_value=np.nan) for x in (lat1, lon1, lat2, lon2)])
        return pd.Series(pd.array(d, dtype="Float64")).where(nearest_in_batch(key, d, k) & ~np.isnan(d))
    return near_metres


def _unit(lat, lon):
    """Points on the unit sphere, as an array of 3 rows."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def closest_on_arc(lat, lon, lat1, lon1, lat2, lon2):
    """Latitude and longitude of the point of each great-circle arc that is closest to a
    point, for numpy arrays of degrees.  A zero-length arc is its single end point."""
    p, a, b = _unit(lat, lon), _unit(lat1, lon1), _unit(lat2, lon2)
    normal = np.cross(a, b, axis=0)
    size = (normal * normal).sum(axis=0)
    with np.errstate(invalid="ignore", divide="ignore"):
        # The point's projection onto the great circle.
        q = p - np.where(size > 1e-30, (p * normal).sum(axis=0) / size, 0.0) * normal
        length = np.sqrt((q * q).sum(axis=0))
        # It lies on the arc if it is on the arc's side of both ends.
        inside = ((size > 1e-30) & (length > 1e-15) & ((np.cross(a, q, axis=0) * normal).sum(axis=0) >= 0)
                  & ((np.cross(q, b, axis=0) * normal).sum(axis=0) >= 0))
        foot_lat, foot_lon = np.degrees(np.arcsin(np.clip(q[2] / length, -1, 1))), np.degrees(np.arctan2(q[1], q[0]))
    first = ((p - a) ** 2).sum(axis=0) <= ((p - b) ** 2).sum(axis=0)
    return (np.where(inside, foot_lat, np.where(first, lat1, lat2)),
            np.where(inside, foot_lon, np.where(first, lon1, lon2)))


NEAREST_ARC = StructType().add("dist_m", DoubleType()).add("arc", IntegerType()).add("foot_lat", DoubleType()).add("foot_lon", DoubleType())


def nearest_arcs(lat: pa.Array, lon: pa.Array, arcs: pa.Array) -> pa.Array:
    """`nearest_arc` for Arrow arrays."""
    counts = arcs.value_lengths().to_numpy(zero_copy_only=False)
    ends = arcs.flatten()
    lat, lon = (np.repeat(x.to_numpy(zero_copy_only=False), counts) for x in (lat, lon))
    foot = closest_on_arc(lat, lon, *[ends.field(c).to_numpy(zero_copy_only=False) for c in ("lat1", "lon1", "lat2", "lon2")])
    dist = vincenty_inverse(lat, lon, *foot)
    row, starts = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
    # By row, then distance; the sort is stable, so the first of equally near arcs comes first.
    best = np.lexsort((dist, row))[starts]
    columns = [dist[best], (best - starts).astype("int32"), foot[0][best], foot[1][best]]
    return pa.StructArray.from_arrays([pa.array(c, from_pandas=True) for c in columns], NEAREST_ARC.names)


@F.arrow_udf(NEAREST_ARC)
def _nearest_arc(lat: pa.Array, lon: pa.Array, arcs: pa.Array) -> pa.Array:
    return nearest_arcs(lat, lon, arcs)


def nearest_arc(lat: str, lon: str, arcs: str | Column) -> Column:
    """Column: the nearest of an array of great-circle arcs (structs with lat1, lon1, lat2 and
    lon2; at least one), ends included.  Its fields are dist_m, the distance in metres; arc, the
    arc's place in the array, from 0; and the closest point, foot_lat and foot_lon.

    The closest point is found on the sphere, and the distance to it is measured on the
    ellipsoid.  As all arcs of a row are compared at once, no pair of point and arc is shuffled.
    """
    return _nearest_arc(F.col(lat), F.col(lon), arcs)


def add_arc_distance(df: DataFrame, lat: str, lon: str, lat1: str, lon1: str,
                     lat2: str, lon2: str, out: str = "dist_m") -> DataFrame:
    """Add the distance in metres from a point to the great-circle arc between two ends."""
    arc = F.struct(*[F.col(c).cast("double").alias(n) for c, n in zip((lat1, lon1, lat2, lon2), ("lat1", "lon1", "lat2", "lon2"))])
    keep = [c for c in df.columns if c != out]
    return df.select(*keep, F.explode(F.array(nearest_arc(lat, lon, F.array(arc))["dist_m"])).alias(out))


def deg_lat_span(radius_m: float) -> float:
    """Degrees of latitude that `radius_m` metres can span, at most."""
    return radius_m / METRES_PER_DEG_LAT_MIN
