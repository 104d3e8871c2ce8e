"""A latitude-band grid for distance joins.

A bare distance predicate between two tables becomes a nested-loop join.
Instead, both sides get integer cell keys and meet in an equi-join:

* Bands of height `h` degrees of latitude, with `h` chosen from the search
  radius so a band is at least one radius tall.
* Each band is cut into `nx` cells of equal longitude width, with `nx`
  chosen so a cell is at least one radius wide even at the band's poleward
  edge.  Near the poles a band has few cells, so a search circle there still
  touches only a handful of them.
* A point lies in exactly one cell.  A search circle is covered by every
  cell that meets its bounding box, so a place within the radius of a probe
  always shares a key with one of the probe's cells, and a (probe, place)
  pair meets exactly once.

The band height can be a column, where searches of one join differ in size.

A probe is covered by at most 3 bands and, per band, by at most about 5
cells, at every latitude.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from .geodesic import METRES_PER_DEG_LAT_MIN, METRES_PER_DEG_LON_EQUATOR

# Widening applied to every search box, against rounding at box edges.
_BOX_SLACK = 1.001


def band_height(radius_m: float) -> float:
    """Band height in degrees for a search radius in metres."""
    return max(radius_m * _BOX_SLACK / METRES_PER_DEG_LAT_MIN, 1e-5)


def _n_bands(h: float | Column) -> Column:
    return F.ceil(180.0 / h) if isinstance(h, Column) else F.lit(int(math.ceil(180.0 / h)))


def band_of(lat, h: float | Column) -> Column:
    lat = F.col(lat) if isinstance(lat, str) else lat
    return F.least(F.greatest(F.floor((lat + F.lit(90.0)) / F.lit(h)), F.lit(0)),
                   _n_bands(h) - 1).cast("int")


def cells_in_band(band: Column, h: float | Column) -> Column:
    """Number of longitude cells of a band (at least 1)."""
    south = band.cast("double") * F.lit(h) - F.lit(90.0)
    north = south + F.lit(h)
    edge = F.least(F.greatest(F.abs(south), F.abs(north)), F.lit(90.0))
    n = F.floor(F.lit(360.0) * F.cos(F.radians(edge)) / F.lit(h))
    return F.greatest(n, F.lit(1)).cast("int")


def _key(band: Column, col: Column) -> Column:
    return band.cast("long") * F.lit(1 << 32) + col.cast("long")


def cell_of(lat, lon, h: float | Column) -> Column:
    """The cell key of a point: band * 2^32 + column, one long."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    band = band_of(lat, h)
    nx = cells_in_band(band, h)
    col = F.least(F.floor((lon + F.lit(180.0)) / (F.lit(360.0) / nx)), nx - 1).cast("int")
    return _key(band, col)


def search_box(lat, radius_m: float | Column) -> tuple[Column, Column]:
    """(dlat, dlon) in degrees bounding every point within `radius_m` of a
    point at latitude `lat`.  dlon is 360 when the box reaches a pole."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    dlat = F.lit(radius_m * _BOX_SLACK / METRES_PER_DEG_LAT_MIN)
    reach = F.abs(lat) + dlat
    dlon = F.when(reach >= F.lit(89.999), F.lit(360.0)).otherwise(
        F.lit(radius_m * _BOX_SLACK / METRES_PER_DEG_LON_EQUATOR) / F.cos(F.radians(reach)))
    return dlat, F.least(dlon, F.lit(360.0))


def covering_cells(lat, lon, radius_m: float | Column, h: float | Column) -> Column:
    """Array of cell keys covering a search circle.

    Every point within `radius_m` metres of (lat, lon) lies in one of the
    returned cells; the array holds no duplicates.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    dlat, dlon = search_box(lat, radius_m)
    b_lo = band_of(lat - dlat, h)
    b_hi = band_of(lat + dlat, h)

    def band_cells(b):
        nx = cells_in_band(b, h)
        w = F.lit(360.0) / nx
        lo = F.floor((lon - dlon + F.lit(180.0)) / w).cast("int")
        hi = F.floor((lon + dlon + F.lit(180.0)) / w).cast("int")
        full = (dlon >= F.lit(180.0)) | (hi - lo + 1 >= nx)
        cols = F.when(full, F.sequence(F.lit(0), nx - 1)).otherwise(
            F.transform(F.sequence(lo, hi), lambda c: F.pmod(c, nx)))
        return F.transform(F.array_distinct(cols), lambda c: _key(b, c))

    per_band = F.transform(F.sequence(b_lo, b_hi), band_cells)
    return F.flatten(per_band)


def lon_gap(lon1, lon2) -> Column:
    """Absolute longitude difference in degrees, the short way round."""
    lon1 = F.col(lon1) if isinstance(lon1, str) else lon1
    lon2 = F.col(lon2) if isinstance(lon2, str) else lon2
    d = F.abs(lon1 - lon2)
    return F.least(d, F.lit(360.0) - d)
