"""Streams take a long backlog in few batches."""

from __future__ import annotations

from wayfarer.operators import proximity as px
from wayfarer.session import backlog_share
from wayfarer.streaming import nearest


def test_batches_do_not_grow_with_the_backlog(spark, tmp_path, monkeypatch):
    positions = spark.range(40).selectExpr(
        "id position_id", "id session_id", "timestamp'2026-06-01' ts", "51.5D lat", "0.0D lon", "'pub' amenity", "1.0D accuracy_m")
    positions.write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/positions")
    assert backlog_share(spark, f"{tmp_path}/positions", 2) in (20, 21)
    places = spark.createDataFrame(
        [("u10h", "pub", 1, "The Made Up Arms", 51.5, 0.001, None, ["amenity=pub"])],
        "geohash4 string, amenity string, id bigint, name string, lat double, lon double, rating double, key_value array<string>")
    monkeypatch.setattr(nearest, "backlog_share", lambda spark, folder: backlog_share(spark, folder, 2))
    prepared, prepare = [], px.wanted_places
    monkeypatch.setattr(px, "wanted_places", lambda places: prepared.append(1) or prepare(places))
    found = nearest.nearest_stream(spark, f"{tmp_path}/positions", places, f"{tmp_path}/answers", f"{tmp_path}/checkpoint")
    assert found.count() == 40 and prepared == [1]
    assert spark.read.parquet(f"{tmp_path}/answers").select("batch_id").distinct().count() <= 3
