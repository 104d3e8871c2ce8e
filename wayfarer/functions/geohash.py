"""Geohash cells as JVM column expressions.

A geohash interleaves 30 bits of longitude with 30 bits of latitude
(longitude in the higher bit of each pair) and writes the 60 bits as 12
base-32 characters.  Everything here is built from integer and string
column functions, so it stays inside whole-stage code generation and never
leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 digits, in value order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# The digits `conv(..., 10, 32)` writes, in value order.
CONV_BASE32_DIGITS = "0123456789abcdefghijklmnopqrstuv"

_BITS = 30
_SCALE = float(1 << _BITS)
_MAX_CELL = (1 << _BITS) - 1

# Masks that spread a 30-bit integer onto the even bits of a 60-bit one.
_SPREAD_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lon_bits(lon) -> Column:
    """The 30-bit longitude index: floor((lon + 180) / 360 * 2^30), capped."""
    x = F.floor((_col(lon) + F.lit(180.0)) / F.lit(360.0) * F.lit(_SCALE))
    return F.least(F.greatest(x, F.lit(0)), F.lit(_MAX_CELL)).cast("long")


def lat_bits(lat) -> Column:
    """The 30-bit latitude index: floor((lat + 90) / 180 * 2^30), capped."""
    y = F.floor((_col(lat) + F.lit(90.0)) / F.lit(180.0) * F.lit(_SCALE))
    return F.least(F.greatest(y, F.lit(0)), F.lit(_MAX_CELL)).cast("long")


def _spread(v: Column) -> Column:
    for shift, mask in _SPREAD_STEPS:
        v = v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))
    return v


def _compact(v: Column) -> Column:
    """Inverse of _spread: gather the even bits of v into a dense integer."""
    v = v.bitwiseAND(F.lit(0x5555555555555555))
    for shift, mask in (
        (1, 0x3333333333333333),
        (2, 0x0F0F0F0F0F0F0F0F),
        (4, 0x00FF00FF00FF00FF),
        (8, 0x0000FFFF0000FFFF),
        (16, 0x00000000FFFFFFFF),
    ):
        v = v.bitwiseOR(F.shiftright(v, shift)).bitwiseAND(F.lit(mask))
    return v


def geohash(lat, lon, precision: int = 12) -> Column:
    """Standard base-32 geohash of (lat, lon), `precision` characters (1-12)."""
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be between 1 and 12")
    z = F.shiftleft(_spread(lon_bits(lon)), 1).bitwiseOR(_spread(lat_bits(lat)))
    text = F.lpad(F.conv(z.cast("string"), 10, 32), 12, "0")
    full = F.translate(F.lower(text), CONV_BASE32_DIGITS, GEOHASH_ALPHABET)
    return full if precision == 12 else F.substring(full, 1, precision)


def with_cells(df, precisions=(3, 4, 5, 6, 7, 9, 12), lat="lat", lon="lon",
               prefix="geohash"):
    """Add one geohash column per precision.

    The full 12-character hash is computed once and the shorter cells are
    cut from it, so the bit interleaving runs once per row.
    """
    tmp = f"__{prefix}_full"
    out = df.withColumn(tmp, geohash(lat, lon, 12))
    cols = {f"{prefix}{p}": (F.col(tmp) if p == 12 else F.substring(tmp, 1, p))
            for p in precisions}
    return out.withColumns(cols).drop(tmp)


def decode_box(cell) -> tuple[Column, Column, Column, Column]:
    """(south, west, north, east) of the box a geohash cell covers.

    Works for any cell length from 1 to 12, including a column holding cells
    of mixed lengths.  Each bit step mentions its input twice, so decode a
    stored or aggregated cell column, not an expression that a filter would
    inline into every step.
    """
    c = _col(cell)
    n_chars = F.length(c)
    n_bits = n_chars * 5
    z = F.conv(F.translate(F.lower(c), GEOHASH_ALPHABET, CONV_BASE32_DIGITS), 32, 10).cast("long")
    odd = (n_bits % 2) == 1
    # Longitude takes the first (highest) bit; when the bit count is even the
    # longitude bits sit on the odd positions counted from the lowest bit.
    lon_idx = _compact(F.when(odd, z).otherwise(F.shiftright(z, 1)))
    lat_idx = _compact(F.when(odd, F.shiftright(z, 1)).otherwise(z))
    n_lon = F.ceil(n_bits / 2).cast("int")
    n_lat = F.floor(n_bits / 2).cast("int")
    lon_w = F.lit(360.0) / F.pow(F.lit(2.0), n_lon)
    lat_h = F.lit(180.0) / F.pow(F.lit(2.0), n_lat)
    west = lon_idx * lon_w - F.lit(180.0)
    south = lat_idx * lat_h - F.lit(90.0)
    return south, west, south + lat_h, west + lon_w


def cell_centre(cell) -> tuple[Column, Column]:
    """(lat, lon) of the centre of a geohash cell's box."""
    south, west, north, east = decode_box(cell)
    return (south + north) / 2, (west + east) / 2


def neighbour_cells(lat, lon, precision: int = 4) -> Column:
    """Array of the cell of (lat, lon) at `precision` and its up to eight
    neighbours (fewer next to a pole; longitude wraps at the antimeridian).

    Neighbours are found from the integer cell indices, then each is
    encoded from its centre point, so no cell text is ever decoded.
    """
    n_bits = 5 * precision
    nx, ny = (n_bits + 1) // 2, n_bits // 2
    x = F.shiftright(lon_bits(lon), _BITS - nx)
    y = F.shiftright(lat_bits(lat), _BITS - ny)
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    inside = F.filter(offsets, lambda o: (y + o["dy"] >= 0) & (y + o["dy"] < F.lit(1 << ny)))
    w, h = 360.0 / (1 << nx), 180.0 / (1 << ny)
    return F.transform(inside, lambda o: geohash(
        (y + o["dy"] + F.lit(0.5)) * F.lit(h) - F.lit(90.0),
        (F.pmod(x + o["dx"], F.lit(1 << nx)) + F.lit(0.5)) * F.lit(w) - F.lit(180.0), precision))
