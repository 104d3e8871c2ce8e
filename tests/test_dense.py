"""Nearest searches where places are dense.  The city is made up for the tests."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.functions.geodesic import add_distance, vincenty_inverse
from wayfarer.functions.geohash import geohash
from wayfarer.operators import proximity as px
from wayfarer.operators.peaks import find_peaks
from wayfarer.operators.search import format_features

KEYS = (("p_amenity", "amenity"),)


def city(spark, n, centre, seed=0):
    """n places crowding towards a centre, some at one spot, and 60 positions around it."""
    rng = np.random.default_rng(seed)

    def around(size):
        spread = rng.choice([0.0005, 0.01, 0.05], size)
        lat = np.clip(centre[0] + rng.normal(size=size) * spread, -90, 90)
        lon = (centre[1] + rng.normal(size=size) * spread * 2 + 180) % 360 - 180
        return lat, lon

    lat, lon = around(n)
    lat[:n // 20], lon[:n // 20] = centre
    kinds = np.where(rng.random(n) < 0.8, "pub", "bar")
    places = [(i, *map(float, p), str(k)) for i, (*p, k) in enumerate(zip(lat, lon, kinds))]
    probes = [(i, *map(float, p), "pub" if i % 3 else "bar") for i, p in enumerate(zip(*around(60)))]
    return (places, spark.createDataFrame(places, "id long, lat double, lon double, amenity string"),
            probes, spark.createDataFrame(probes, "position_id long, p_lat double, p_lon double, p_amenity string"))


@pytest.mark.parametrize("centre", [(51.5, -0.0001), (-16.8, 179.9999), (78.2, 15.6), (89.99, 0.0)])
def test_dense_searches_equal_all_distances(spark, centre):
    places, cands, probes, asked = city(spark, 3000, centre)
    assert px.is_crowded(cands, 10, 5000.0, KEYS)
    found = px.nearest_k(asked, cands, "position_id", 10, 5000.0, KEYS, ["dist_m", "id"], rounded_below=False)
    got = {(r.position_id, r["rank"]): (r.dist_m, r.id) for r in found.collect()}
    want = {}
    for i, lat, lon, kind in probes:
        mine = [p for p in places if p[3] == kind]
        d = vincenty_inverse(np.full(len(mine), lat), np.full(len(mine), lon), *(np.array([p[c] for p in mine]) for c in (1, 2)))
        near = sorted((round(float(x), 2), p[0]) for x, p in zip(d, mine) if x <= 5000)[:10]
        want |= {(i, rank): x for rank, x in enumerate(near, 1)}
    assert len(want) > 300 and got == want


def test_pairs_stay_level_as_places_grow_denser(spark):
    def pairs(n):
        _, cands, _, asked = city(spark, n, (51.5, -0.1))
        cands = cands.repartition(4).checkpoint()
        return px.pairs_in_reach(px.with_reach(asked, cands, "position_id", 10, 5000.0, KEYS), cands, 5000.0, KEYS).where(
            F.col("lat") != 51.5).count()

    few, many = pairs(1000), pairs(100_000)
    assert many < 3 * few


def test_neighbour_cell_search_measures_few_pairs_where_places_are_dense(spark, monkeypatch):
    measured = []

    def counted(pairs, *columns, **out):
        measured.append(pairs.count())
        return add_distance(pairs, *columns, **out)

    monkeypatch.setattr(px, "add_distance", counted)
    for n in (1000, 30_000):
        _, cands, _, asked = city(spark, n, (51.42, -0.1))
        places = cands.where("lat != 51.42").select(
            "*", geohash(F.col("lat"), F.col("lon"), 4).alias("geohash4"), F.lit("A").alias("name"), F.lit(None).cast("double").alias("rating"))
        asked = asked.toDF("position_id", "lat", "lon", "amenity")
        assert px.nearest_in_neighbour_cells(places, asked).count() > 300
    assert measured[1] < 3 * measured[0]


def test_far_pairs_are_dropped_before_they_are_sorted(spark):
    """Of a crowd in reach, few pairs more than the wanted ones get a distance; ties all do."""
    pairs = spark.range(0, 4000, 1, 1).selectExpr("id div 2000 AS position_id", "51.5D AS p_lat", "0D AS p_lon",
                                                  "51.5 + (id * 7 % 2000) div 4 * 0.00001D AS lat", "0D AS lon")
    got = add_distance(pairs, "p_lat", "p_lon", "lat", "lon", nearest=("position_id", 10)).where("dist_m IS NOT NULL")
    assert {r.position_id: r["count"] for r in got.groupBy("position_id").count().collect()} == {0: 12, 1: 12}
    few = add_distance(pairs.where("id % 500 = 0"), "p_lat", "p_lon", "lat", "lon", nearest=("position_id", 10))
    assert few.where("dist_m IS NOT NULL").count() == 8


def test_peaks_store_no_pairs_of_neighbours(spark, monkeypatch):
    stored, checkpoint = [], type(spark.range(1)).checkpoint

    def counted(df, **how):
        stored.append(df.count())
        return checkpoint(df, **how)

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", counted)
    crowd = spark.range(300).selectExpr("id", "'gcpv' AS geohash4", "concat('Pub ', id) AS name", "51.5 + id * 0.00001D AS lat", "0D AS lon")
    peaks = find_peaks(crowd).collect()
    assert [(p.id, p.n_pubs) for p in peaks] == [(0, 300)] and max(stored) == 300


def test_pairs_of_a_search_come_together(spark):
    """Most searches meet their places in one or two cells, so far pairs can be dropped there."""
    _, cands, _, asked = city(spark, 20_000, (51.42, -0.1))
    apart = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "100",
             "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in apart}
    try:
        for name, value in apart.items():
            spark.conf.set(name, value)
        pairs = px.pairs_in_reach(px.with_reach(asked, cands, "position_id", 10, 5000.0, KEYS), cands, 5000.0, KEYS)
        pieces = pairs.select("position_id", F.spark_partition_id().alias("task")).distinct().count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert 60 <= pieces <= 2 * 60


def test_feature_lists_are_collected_without_sorting_again(spark, capsys):
    found = spark.createDataFrame([(p, i, float(i)) for p in (1, 2) for i in range(12)], "position_id long, id long, dist_m double")
    ranked = px.top_k(found, "position_id", ["dist_m", "id"], 10).selectExpr(
        "position_id", "rank", "id", "concat('Pub ', id) AS name", "'pub' AS amenity", "dist_m", "51.5D AS lat", "0D AS lon",
        "'Rating: (not rated)' AS rating_label")
    lists = format_features(ranked)
    lists.explain()
    assert "Aggregate" not in capsys.readouterr().out
    got = {r.position_id: (r.n_features, [f["name"] for f in json.loads(r.features)]) for r in lists.collect()}
    assert got == {p: (10, [f"Pub {i}" for i in range(10)]) for p in (1, 2)}
