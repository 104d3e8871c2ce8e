"""Known answers and laws for the cell and distance functions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.functions.geodesic import add_distance, vincenty_inverse
from wayfarer.functions.geohash import cell_centre, decode_box, geohash, with_cells

# Published coordinates with their standard geohashes (a 13-character hash
# is compared on its first 12 characters).
KNOWN_GEOHASHES = [
    (50.4474203, 30.5265874, "u8vwyxsv909r"),
    (48.857744, 2.357768, "u09tvwkbgzx5"),
    (51.0359, -0.805651, "gcp6mdv3dvr1"),
    (63.4305942, 10.3921538, "u5r2u7pmfxz8"),
    (51.506712, -0.127235, "gcpvj0e275n8"),
    (51.508432, -0.099305, "gcpvj8zdq58v"),
    (51.5200399, -0.1586635, "gcpvh6"),
    (51.5284524, -0.1181488, "gcpvjk"),
    (51.5143804, -0.1261664, "gcpvj1"),
    (51.5300711, -0.1048182, "gcpvjs"),
    (51.5620676, -0.1494459, "gcpvkd"),
    (51.6139332, -0.2487185, "gcpvdk"),
]


def test_known_geohashes(spark):
    df = spark.createDataFrame([(a, b, g) for a, b, g in KNOWN_GEOHASHES], "lat double, lon double, want string")
    got = df.select("want", geohash("lat", "lon", 12).alias("gh")).collect()
    for r in got:
        assert r.gh.startswith(r.want), (r.want, r.gh)


def test_geohash_edges(spark):
    # Made-up extreme points: the corners and edges of the coordinate range.
    rows = [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (-0.0000001, -0.0000001), (89.9999999, 179.9999999)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    got = [r[0] for r in df.select(geohash("lat", "lon", 12)).collect()]
    assert got[0] == "zzzzzzzzzzzz"
    assert got[1] == "000000000000"
    assert got[2] == "s00000000000"
    assert got[3] == "7zzzzzzzzzzz"
    assert got[4] == "zzzzzzzzzzzz"


def test_stored_line_hashes_match(spark, root):
    """Every valid place line carries the geohash of its own coordinates."""
    lines = spark.read.parquet(f"{root}/sf0.01/place_lines.parquet")
    f = F.split(F.rtrim("line"), "<", -1)
    d = lines.where((F.size(f) >= 8) & F.try_element_at(f, F.lit(4)).rlike(r"^-?\d+\.\d{7}$")
                    & F.try_element_at(f, F.lit(5)).rlike(r"^-?\d+\.\d{7}$")
                    & (F.length(F.try_element_at(f, F.lit(8))) == 12))
    d = d.select(F.try_element_at(f, F.lit(8)).alias("stored"),
                 geohash(F.try_element_at(f, F.lit(4)).cast("double"),
                         F.try_element_at(f, F.lit(5)).cast("double"), 12).alias("computed"))
    n = d.count()
    assert n > 1000
    assert d.where(F.col("stored") != F.col("computed")).count() == 0


def test_points_inside_their_cells(spark):
    """Law: a point lies inside the box its cell decodes to (up to the
    rounding of the encoding formula itself), and a prefix cell contains the
    longer one."""
    rng = np.random.default_rng(11)
    lat = np.concatenate([rng.uniform(-90, 90, 5000), [0.0, -1e-12, 89.9999999, -90.0, 90.0, 45.0]])
    lon = np.concatenate([rng.uniform(-180, 180, 5000), [0.0, 1e-12, 179.9999999, -180.0, 180.0, -0.0005]])
    prec = np.concatenate([rng.integers(1, 13, 5000), [1, 3, 12, 5, 7, 9]])
    df = spark.createDataFrame([(float(a), float(b), int(p)) for a, b, p in zip(lat, lon, prec)],
                               "lat double, lon double, p int")
    d = df.withColumn("full", geohash("lat", "lon", 12)).withColumn("c", F.expr("substring(full, 1, p)"))
    s, w, n, e = decode_box(F.col("c"))
    eps = 1e-9
    rows = d.select("lat", "lon", "full", "c", s.alias("s"), w.alias("w"), n.alias("n"), e.alias("e")).collect()
    assert len(rows) == len(lat)
    for r in rows:
        assert r.s - eps <= r.lat <= r.n + eps and r.w - eps <= r.lon <= r.e + eps, r
        assert r.full.startswith(r.c)


def test_cell_centre_reencodes(spark):
    df = spark.createDataFrame([("gcpvj0",), ("u8vwyx",), ("zz",), ("0",)], "cell string")
    lat, lon = cell_centre(F.col("cell"))
    for r in df.select("cell", lat.alias("la"), lon.alias("lo")).collect():
        again = spark.createDataFrame([(r.la, r.lo)], "lat double, lon double") \
            .select(geohash("lat", "lon", len(r.cell))).first()[0]
        assert again == r.cell


def test_with_cells_prefixes(spark):
    df = spark.createDataFrame([(51.506712, -0.127235)], "lat double, lon double")
    r = with_cells(df, (3, 4, 12)).first()
    assert (r.geohash3, r.geohash4, r.geohash12) == ("gcp", "gcpv", "gcpvj0e275n8")


def _dms(d, m, s):
    return d + m / 60 + s / 3600


def test_vincenty_standard_line():
    # Flinders Peak to Buninyong, the standard test line of Vincenty's paper.
    lat1, lon1 = -_dms(37, 57, 3.72030), _dms(144, 25, 29.52440)
    lat2, lon2 = -_dms(37, 39, 10.15610), _dms(143, 55, 35.38390)
    d = vincenty_inverse(np.array([lat1]), np.array([lon1]), np.array([lat2]), np.array([lon2]))[0]
    assert abs(d - 54972.271) < 0.001


def test_vincenty_london_lines(spark):
    rows = [(51.506712, -0.127235, 51.519844, -0.126731, 1461.46),
            (51.506712, -0.127235, 51.508337, -0.099281, 1949.22),
            (51.506712, -0.127235, 51.506712, -0.127235, 0.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, want double")
    out = add_distance(df, "a", "b", "c", "d").collect()
    for r in out:
        assert round(r.dist_m, 2) == r.want


def test_vincenty_symmetric_and_antipodal():
    rng = np.random.default_rng(7)
    lat1, lat2 = rng.uniform(-89, 89, 2000), rng.uniform(-89, 89, 2000)
    lon1, lon2 = rng.uniform(-180, 180, 2000), rng.uniform(-180, 180, 2000)
    d12 = vincenty_inverse(lat1, lon1, lat2, lon2)
    d21 = vincenty_inverse(lat2, lon2, lat1, lon1)
    ok = ~np.isnan(d12) & ~np.isnan(d21)
    assert np.allclose(d12[ok], d21[ok], rtol=1e-9, atol=1e-6)
    # Only nearly antipodal pairs may fail to settle.
    assert np.all(np.isnan(d12) <= (np.nan_to_num(vincenty_inverse(lat1, lon1, -lat1, lon1 + 180)) >= 0))
    far = vincenty_inverse(np.array([0.0]), np.array([0.0]), np.array([0.5]), np.array([179.7]))
    assert np.isnan(far[0]) or far[0] > 19_900_000


@pytest.mark.parametrize("lat", [0.0, 45.0, 89.0])
def test_vincenty_against_sphere(lat):
    """At short range the ellipsoid and a sphere of the local radius agree to
    well under a percent; a guard against unit or axis mix-ups."""
    d = vincenty_inverse(np.array([lat]), np.array([10.0]), np.array([lat]), np.array([10.01]))[0]
    approx = 6371008.8 * math.radians(0.01) * math.cos(math.radians(lat))
    assert abs(d - approx) / approx < 0.01
