"""Distance joins against brute force: every pair of probe and place (or
route segment and place) measured directly, with no cell covering."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.functions.geodesic import add_arc_distance, add_distance
from wayfarer.operators import proximity as px
from wayfarer.operators import search as se
from wayfarer.plans import jobs

PLACE_SCHEMA = "geohash4 string, amenity string, id bigint, name string, lat double, lon double, " \
               "rating double, key_value array<string>"


def _places(spark, pts):
    """Made-up places at the given (lat, lon) points, all pubs."""
    rows = [("x", "pub", i, f"p{i}", la, lo, None, ["amenity=pub"]) for i, (la, lo) in enumerate(pts)]
    return spark.createDataFrame(rows, PLACE_SCHEMA)


def _edge_points():
    """Made-up points near longitude 0 and 180, a pole and the equator, with
    neighbours scattered within a few hundred metres to a few kilometres."""
    rng = np.random.default_rng(3)
    centres = [(51.5, 0.0), (-17.3, 179.999), (-17.3, -179.999), (89.99, 10.0), (-89.995, -70.0),
               (0.0, 0.0), (78.2, 15.6)]
    pts = []
    for la, lo in centres:
        for _ in range(40):
            dla, dlo = rng.normal(0, 0.01), rng.normal(0, 0.02)
            nla = max(-90.0, min(90.0, la + dla))
            nlo = ((lo + dlo + 180.0) % 360.0) - 180.0
            pts.append((round(nla, 7), round(nlo, 7)))
    return centres, pts


@pytest.mark.parametrize("radius", [300.0, 2500.0])
def test_within_radius_equals_brute_force(spark, radius):
    centres, pts = _edge_points()
    places = _places(spark, pts)
    probes = spark.createDataFrame([(i, la, lo, "pub") for i, (la, lo) in enumerate(centres + pts[::7])],
                                   "position_id bigint, lat double, lon double, amenity string")
    got = {(r.position_id, r.id) for r in px.within_radius(places, probes, radius).collect()}
    pairs = probes.select("position_id", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon")) \
        .crossJoin(places.select("id", "lat", "lon"))
    want = {(r.position_id, r.id) for r in add_distance(pairs, "p_lat", "p_lon", "lat", "lon")
            .where(F.col("dist_m") <= radius).collect()}
    assert got == want
    assert len(want) > 50


def test_nearest_within_is_closest(spark, root):
    """Law: every returned place is within 5 km, ranks follow distance, and no
    closer unlisted candidate exists (checked against all pairs)."""
    path = os.path.join(root, "sf0.01")
    near = jobs.nearest_within(spark, path)
    rows = near.toPandas()
    assert (rows["dist_m"] <= 5000).all()
    places = jobs._places(spark, path)
    pos = spark.read.parquet(f"{path}/visitor_positions.parquet").dropDuplicates(["position_id"]) \
        .where(F.col("amenity").isNotNull()).limit(150)
    pairs = (pos.select("position_id", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), "amenity")
             .crossJoin(places.select("id", "lat", "lon", "key_value"))
             .where(F.array_contains("key_value", F.concat(F.lit("amenity="), F.col("amenity")))))
    d = add_distance(pairs, "p_lat", "p_lon", "lat", "lon").where(F.col("dist_m") <= 5000).toPandas()
    d["r"] = d["dist_m"].round(2)
    for pid, grp in d.groupby("position_id"):
        got = rows[rows.position_id == pid].sort_values("rank")
        want = sorted(grp["r"].tolist())[:10]
        assert np.allclose(got["dist_m"].tolist(), want, atol=0.011), pid


ROUTE_SCHEMA = "route_id bigint, route_name string, geometry string, width_m double"


def _python_vertices(g):
    m = re.match(r"(?is)^\s*linestring\s*\((.*)\)\s*$", g)
    if m:
        out = []
        for part in m.group(1).split(","):
            nums = part.split()
            if len(nums) < 2:
                return None
            out.append((float(nums[0]), float(nums[1])))
        return out
    try:
        obj = json.loads(g)
    except ValueError:
        return None
    if not isinstance(obj, dict) or str(obj.get("type", "")).lower() != "linestring":
        return None
    return [(float(c[0]), float(c[1])) for c in obj["coordinates"]]


def test_arc_distance_known_cases(spark):
    # Made-up segment along the equator from lon 0 to lon 1.
    rows = [(0.0, 0.5, 0.0, 0.0, 0.0, 1.0),      # on the arc
            (0.01, 0.5, 0.0, 0.0, 0.0, 1.0),     # 0.01 deg north of its middle
            (0.0, 2.0, 0.0, 0.0, 0.0, 1.0),      # beyond the east end
            (0.0, 2.0, 0.0, 1.0, 0.0, 1.0)]      # zero-length segment
    df = spark.createDataFrame(rows, "lat double, lon double, lat1 double, lon1 double, lat2 double, lon2 double")
    d = [r.dist_m for r in add_arc_distance(df, "lat", "lon", "lat1", "lon1", "lat2", "lon2").collect()]
    assert d[0] < 1e-6
    assert abs(d[1] - 1105.7) < 2
    assert abs(d[2] - 111319.5) < 1
    assert abs(d[3] - 111319.5) < 1


def test_cell_edge_misses_is_the_difference(spark, root):
    path = os.path.join(root, "sf0.01")
    places = jobs._places(spark, path)
    pos = spark.read.parquet(f"{path}/visitor_positions.parquet")
    exact = px.nearest_within_ranked(places, pos).select("position_id", "geohash4", "place_amenity", "id")
    quick = px.nearest_in_cell_ranked(places, pos).select("position_id", "geohash4", "place_amenity", "id")
    want = {tuple(r) for r in exact.subtract(quick).collect()}
    got = jobs.cell_edge_misses(spark, path).collect()
    assert {(r.position_id, r.geohash4, r.amenity, r.id) for r in got} == want
    assert {r.reason for r in got} <= {"other_cell", "amenity_column", "rank_or_rounding"}
    assert any(r.reason == "other_cell" for r in got)


def test_measure_distances_matches_kernel(spark, root):
    path = os.path.join(root, "sf0.01")
    out = jobs.measure_distances(spark, path)
    n_pos = spark.read.parquet(f"{path}/visitor_positions.parquet").select("position_id").distinct().count()
    n_sites = spark.read.parquet(f"{path}/visit_sites.parquet").count()
    assert out.count() == n_pos * n_sites
    sample = out.join(spark.read.parquet(f"{path}/visitor_positions.parquet")
                      .dropDuplicates(["position_id"]).select("position_id", "lat", "lon"), "position_id") \
        .limit(500).toPandas()
    from wayfarer.functions.geodesic import vincenty_inverse
    want = vincenty_inverse(sample["lat"].to_numpy(), sample["lon"].to_numpy(),
                            sample["site_lat"].to_numpy(), sample["site_lon"].to_numpy())
    ok = ~np.isnan(want)
    assert np.allclose(sample["dist_m"].to_numpy()[ok], want[ok], rtol=1e-12)
    assert (sample["dist_m"].isna().to_numpy() == ~ok).all()


def test_radius_geojson_keeps_every_site(spark, root):
    path = os.path.join(root, "sf0.01")
    out = jobs.radius_geojson(spark, path).toPandas()
    assert len(out) == spark.read.parquet(f"{path}/visit_sites.parquet").count()
    assert (out["geojson"].isna() == (out["n_points"] == 0)).all()


def test_site_searches_use_size_checked_broadcast(spark, root):
    path = os.path.join(root, "sf0.01")
    plan = jobs.places_near_sites(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_place_selection_by_cell(spark):
    places = _places(spark, [(51.5, -0.1), (51.5, -0.1), (10.0, 10.0)])
    places = places.withColumn("geohash4", F.when(F.col("id") == 2, "s1z0").otherwise("gcpv"))
    assert se.places_in_cell(places, None, "pub").count() == 2


def test_pub_areas_are_chains(spark):
    """Made-up pubs 200 m apart form one area; one that is 2 km away is alone."""
    step = 200 / 111_195
    places = _places(spark, [(51.5 + i * step, 0.0) for i in range(12)] + [(51.5 + 30 * step, 0.0)])
    areas = px.pub_areas(places).toPandas()
    assert sorted(areas.groupby("area").size()) == [1, 12]
    assert (areas.groupby("area").size() == areas.groupby("area").n_pubs.first()).all()


def test_components_equal_brute_force(spark):
    from wayfarer.operators.components import connected_components
    rng = np.random.default_rng(2)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (170, 2))] + [(i, i + 1) for i in range(400, 460)]
    low = {x: x for link in links for x in link}
    for _ in range(100):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    single = {a for a, b in links if a == b}
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == {k: v for k, v in low.items() if k in {r.node for r in found}}
    assert set(low) - {r.node for r in found} <= single


def _py_geohash(lat, lon, n):
    """Plain Python geohash encoder, for checking."""
    x = min(max(int(np.floor((lon + 180) / 360 * 2 ** 30)), 0), 2 ** 30 - 1)
    y = min(max(int(np.floor((lat + 90) / 180 * 2 ** 30)), 0), 2 ** 30 - 1)
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    bits = []
    for i in range(30):
        bits += [(x >> (29 - i)) & 1, (y >> (29 - i)) & 1]
    return "".join(alphabet[int("".join(map(str, bits[5 * c:5 * c + 5])), 2)] for c in range(n))


def _py_neighbours(lat, lon):
    x = min(max(int(np.floor((lon + 180) / 360 * 2 ** 30)), 0), 2 ** 30 - 1) >> 20
    y = min(max(int(np.floor((lat + 90) / 180 * 2 ** 30)), 0), 2 ** 30 - 1) >> 20
    out = set()
    for dy in (-1, 0, 1):
        for dx in (-1, 0, 1):
            if 0 <= y + dy < 1024:
                out.add(_py_geohash((y + dy + 0.5) * 180 / 1024 - 90, ((x + dx) % 1024 + 0.5) * 360 / 1024 - 180, 4))
    return out


def test_neighbour_cells_edges(spark):
    from wayfarer.functions.geohash import neighbour_cells
    # Made-up points: London, next to the antimeridian, next to the north pole.
    pts = [(51.506712, -0.127235), (-17.3, 179.999), (89.99, 10.0)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [set(r[0]) for r in df.select(neighbour_cells(F.col("lat"), F.col("lon"), 4)).collect()]
    for (la, lo), cells in zip(pts, got):
        assert cells == _py_neighbours(la, lo)
        assert _py_geohash(la, lo, 4) in cells
    assert len(got[0]) == 9 and len(got[2]) == 6


def test_nearest_in_neighbour_cells_equals_brute_force(spark, root):
    path = os.path.join(root, "sf0.01")
    places = jobs._places(spark, path).toPandas()
    pos = spark.read.parquet(f"{path}/visitor_positions.parquet").dropDuplicates(["position_id"]) \
        .where(F.col("amenity").isNotNull()).toPandas().head(200)
    got = jobs.nearest_in_neighbour_cells(spark, path).toPandas()
    from wayfarer.functions.geodesic import vincenty_inverse
    for p in pos.itertuples():
        cells = _py_neighbours(p.lat, p.lon)
        c = places[(places.amenity == p.amenity) & places.geohash4.isin(cells)].copy()
        if len(c):
            c["d"] = np.round(vincenty_inverse(np.full(len(c), p.lat), np.full(len(c), p.lon),
                                               c["lat"].to_numpy(), c["lon"].to_numpy()) + 1e-9, 2)
            c = c[c.d < 5000].sort_values(["d", "id", "geohash4"]).head(10)
        mine = got[got.position_id == p.position_id].sort_values("rank")
        assert mine["id"].tolist() == c["id"].tolist(), p.position_id
