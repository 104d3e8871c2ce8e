"""Jobs whose output is not fixed to the row: round trips, stored layouts,
free random choices and the XML source."""

from __future__ import annotations

import bz2
import json
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from wayfarer.operators import gazetteer as gz
from wayfarer.operators import places as pl
from wayfarer.operators import search as se
from wayfarer.plans import jobs
from wayfarer.sources import place_lines as lines_src
from wayfarer.sources.tables import append_new_places, read_places

from .compare import assert_same


def _folder(root, name="sf0.01"):
    return os.path.join(root, name)


def test_write_place_lines_reloads_to_same_table(spark, root):
    path = _folder(root)
    places = jobs._places(spark, path)
    out = tempfile.mkdtemp(prefix="wayfarer-lines-")
    back = jobs.write_place_lines(spark, path, out_dir=out)
    reloaded = pl.load_places(back.withColumn("source_file", F.lit("written")))
    cols = list(pl.PLACE_COLUMNS)
    assert_same(reloaded.select(*cols).toPandas(), places.select(*cols).toPandas(), name="reload")


def test_load_places_stores_quarantine_and_is_idempotent(spark, root):
    path = _folder(root, "odd")
    out = tempfile.mkdtemp(prefix="wayfarer-load-")
    first = jobs.load_places(spark, path, out_dir=out)
    n = first.count()
    rejects = spark.read.parquet(f"{out}/rejects")
    reasons = {r.reason for r in rejects.select("reason").distinct().collect()}
    assert {"progress", "field_count", "coordinate"} <= reasons
    again = jobs.load_places(spark, path, out_dir=out)
    assert again.count() == n
    keys = again.groupBy(*pl.PLACE_KEY).count().where("count > 1")
    assert keys.count() == 0


def test_partitioned_layout_prunes_and_appends_nothing_twice(spark, root):
    path = _folder(root)
    out = tempfile.mkdtemp(prefix="wayfarer-part-")
    places = jobs._places(spark, path)
    append_new_places(places, f"{out}/places")
    append_new_places(places, f"{out}/places")
    stored = read_places(spark, f"{out}/places")
    assert stored.count() == places.count()
    cell2 = places.select(F.substring("geohash4", 1, 2).alias("c")).first().c
    one = stored.where(F.col("geohash2") == cell2)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(geohash2" in plan
    assert one.count() == places.where(F.col("geohash4").startswith(cell2)).count()
    assert any(name.startswith("geohash2=") for name in os.listdir(f"{out}/places"))


def test_token_postings_law(spark, root):
    path = _folder(root)
    places = jobs._places(spark, path)
    post = pl.token_postings(places)
    tokens = ["amenity=pub", "real_ale=yes"]
    by_post = (post.where(F.col("token").isin(tokens)).groupBy(*pl.PLACE_KEY)
               .agg(F.count_distinct("token").alias("n")).where(F.col("n") == len(tokens)))
    by_scan = places.where(F.array_contains("key_value", tokens[0]) & F.array_contains("key_value", tokens[1]))
    assert by_post.count() == by_scan.count() > 0


def test_pick_sites_properties(spark, root):
    path = _folder(root)
    out = jobs.pick_sites(spark, path).toPandas()
    sites = spark.read.parquet(f"{path}/visit_sites.parquet").toPandas()
    enabled = sites[sites["enabled"].fillna(True).astype(bool)]
    assert out["session_id"].is_unique
    assert set(out["site_name"]) <= set(enabled["site_name"])
    again = jobs.pick_sites(spark, path).toPandas()
    assert out.sort_values("session_id").reset_index(drop=True).equals(
        again.sort_values("session_id").reset_index(drop=True))
    # Made-up sites, all disabled: every session gets the default point.
    none = spark.createDataFrame([("x", 1.0, 2.0, False)], "site_name string, lat double, lon double, enabled boolean")
    pos = spark.read.parquet(f"{path}/visitor_positions.parquet")
    d = se.pick_sites(pos, none).toPandas()
    assert d["site_name"].isna().all() and (d["lat"] == 51.506712).all() and (d["lon"] == -0.127235).all()


def test_pick_sites_spreads_evenly(spark):
    # Made-up sessions and sites.
    pos = spark.range(20000).select(F.col("id").alias("session_id"))
    sites = spark.createDataFrame([(f"s{i}", float(i), 0.0, None) for i in range(4)],
                                  "site_name string, lat double, lon double, enabled boolean")
    counts = Counter(r.site_name for r in se.pick_sites(pos, sites).collect())
    assert set(counts) == {"s0", "s1", "s2", "s3"}
    assert min(counts.values()) > 4500


def test_sample_cell_properties(spark, root):
    path = _folder(root)
    places = jobs._places(spark, path)
    busiest = places.groupBy("geohash4").count().orderBy(F.col("count").desc(), "geohash4").first()
    out = jobs.sample_cell(spark, path).toPandas()
    assert len(out) == min(20, busiest["count"])
    cell = places.where(F.col("geohash4") == busiest.geohash4).toPandas()
    for r in out.itertuples():
        match = cell[(cell.id == r.id) & (cell.name == r.name) & (cell.amenity == r.amenity)]
        assert len(match) >= 1
        assert r.last_token == list(match.iloc[0]["key_value"])[-1]
    assert len({(r.id, r.amenity) for r in out.itertuples()}) == len(out)


def test_node_documents(spark, root):
    path = _folder(root)
    docs = jobs.build_node_documents(spark, path, out_dir=tempfile.mkdtemp(prefix="wayfarer-docs-")).toPandas()
    lines = jobs.extract_place_lines(spark, path, out_dir=tempfile.mkdtemp(prefix="wayfarer-x-"))
    assert len(docs) == lines.count()
    assert docs["id"].is_unique
    for r in docs.head(300).itertuples():
        d = json.loads(r.doc)
        assert d["id"] == str(r.id) and d["geo_20km"] == r.geo_20km
        assert d["geo_20m"].startswith(d["geo_2400m"]) and d["geo_2400m"].startswith(d["geo_20km"])
        assert d["geo_20km"].startswith(d["geo_80km"]) and len(d["geo_20m"]) == 8
        assert abs(d["lat"] - r.lat) < 1e-12 and "name" in d["kv"] and d["kv"]["name"]


def test_extract_place_lines_round_trip_through_loader(spark, root):
    path = _folder(root)
    lines = jobs.extract_place_lines(spark, path, out_dir=tempfile.mkdtemp(prefix="wayfarer-x-"))
    ten = lines.select(F.col("node_id").alias("line_id"), F.lit("x").alias("source_file"),
                       F.concat("line", F.lit("<<")).alias("line"))
    rows, rejects = pl.clean_place_lines(ten)
    # Only nodes without an edit time are refused: the loader needs one.
    assert {r.reason for r in rejects.select("reason").distinct().collect()} <= {"date_time"}
    assert rejects.join(ten.where(F.split("line", "<")[1] == ""), "line_id", "left_anti").count() == 0
    assert rows.count() + rejects.count() == lines.count()


def test_enrich_gives_loadable_lines(spark, root):
    path = _folder(root)
    out = jobs.enrich_place_lines(spark, path)
    raw = spark.read.parquet(f"{path}/place_lines.parquet")
    n8_10 = lines_src.read_place_lines(raw).count()
    assert out.count() == n8_10
    v = lines_src.validate_place_lines(out)
    assert v.where(F.col("n_fields") != 10).count() == 0
    assert out.where(~F.col("line").contains("addr:city=")).count() == 0


def test_nodes_to_places_keys(spark, root):
    path = _folder(root)
    out = jobs.nodes_to_places(spark, path, out_dir=tempfile.mkdtemp(prefix="wayfarer-n2p-"))
    assert out.groupBy(*pl.PLACE_KEY).count().where("count > 1").count() == 0
    cells = se.site_cells(spark.read.parquet(f"{path}/visit_sites.parquet")).select("geohash4").distinct()
    assert out.join(cells, "geohash4", "left_anti").count() == 0
    assert out.count() > 0


def test_node_update_lists_changed_places_once(spark):
    # Made-up nodes: a renamed place, one that loses its name, a new one, an older version, an untagged node.
    schema = ("node_id long, version long, ts string, uid string, user_name string, changeset long, "
              "lat double, lon double, tags array<struct<k: string, v: string>>")

    def node(i, version, name, lat=1.0):
        return (i, version, "2020-01-01T00:00:00Z", "1", "a", None, lat, 2.0, None if name is None else [("name", name)])

    stored = spark.createDataFrame([node(1, 1, "Fox"), node(2, 1, "Hen"), node(4, 3, "Owl"), node(5, 1, None)], schema)
    update = spark.createDataFrame([node(1, 2, "Red Fox"), node(2, 2, ""), node(3, 1, "Elk"), node(3, 1, "Elk"),
                                    node(4, 2, "Old Owl"), node(5, 2, None, 3.0)], schema)
    out = tempfile.mkdtemp(prefix="wayfarer-update-")
    rows = sorted(tuple(r) for r in jobs.apply_node_update(spark, stored, update, out).collect())
    assert rows == [(1, "changed", 2, "Fox", "Red Fox"), (2, "removed", 2, "Hen", None), (3, "added", 1, None, "Elk")]
    assert jobs.apply_node_update(spark, stored, update, out).count() == 0


def test_read_gazetteer_tsv(spark):
    # A made-up file: quoted tabs, quotes and line breaks, outer spaces, a backslash, empty fields.
    values = ["a\tb", 'the "Old" inn', "two\nlines", " padded ", "back\\slash", ""]
    fields = ['"a\tb"', '"the ""Old"" inn"', '"two\nlines"', " padded ", "back\\slash", ""] + [""] * 17
    d = tempfile.mkdtemp(prefix="wayfarer-tsv-")
    for name in ("a.tsv", "b.tsv"):
        with open(os.path.join(d, name), "w", encoding="utf-8") as fh:
            fh.write("\t".join(gz.GAZETTEER_COLUMNS) + "\n" + "\t".join(fields) + "\n")
    rows = gz.read_gazetteer_tsv(spark, d).collect()
    assert [tuple(r)[:6] for r in rows] == [(*values[:5], None)] * 2


def test_plans_keep_python_out_of_the_row_path(spark, root):
    path = _folder(root)
    for name in ("load_places", "nearest_in_cell", "hotspots", "locality_terms_v6", "extract_place_lines"):
        df = getattr(jobs, name)(spark, path)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan, name
        assert "CartesianProduct" not in plan, name


def test_clip_bbox_pushes_filters(spark, root):
    plan = jobs.clip_bbox(spark, _folder(root))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lon), IsNotNull(lat), GreaterThanOrEqual(lon" in plan


def test_replace_table_keeps_versions_and_reads_newest(spark):
    from wayfarer.sources.tables import read_current, replace_table
    path = os.path.join(tempfile.mkdtemp(prefix="wayfarer-versions-"), "sites")
    replace_table(spark.createDataFrame([("a", 1)], "name string, n int"), path)
    replace_table(spark.createDataFrame([("b", 2), ("c", 3)], "name string, n int"), path)
    assert sorted(r.name for r in read_current(spark, path).collect()) == ["b", "c"]
    assert len([d for d in os.listdir(path) if d.startswith("v=")]) == 2


def test_quarantine_is_not_repeated(spark, root):
    path = _folder(root, "odd")
    out = tempfile.mkdtemp(prefix="wayfarer-q-")
    jobs.load_places(spark, path, out_dir=out)
    n = spark.read.parquet(f"{out}/rejects").count()
    jobs.load_places(spark, path, out_dir=out)
    again = spark.read.parquet(f"{out}/rejects")
    assert again.count() == n > 0
    assert again.select("line_id").distinct().count() == n


def _line(i, time="2026-01-02T03:04:05Z", name="The Crown", tags="amenity=pub"):
    return f"{i}<{time}<7<51.5000001<-0.1200001<{name}<{tags}|gcp|gcpv|gcpvj|gcpvj0<gcpvj0duq533<4.5<2026-02-03 04:05:06"


def test_only_full_times_are_accepted(spark):
    times = ["2026-01-02T03:04:05Z", "2020", "T12:30", "2026-01-02", "2026-13-02T03:04:05Z"]
    lines = spark.createDataFrame([(i, "f", _line(i, t)) for i, t in enumerate(times)],
                                  "line_id bigint, source_file string, line string")
    reasons = {r.line_id: r.reason for r in pl.judge_place_lines(lines).collect()}
    assert reasons == {0: None, 1: "date_time", 2: "date_time", 3: "date_time", 4: "date_time"}


def test_each_load_keeps_its_rejects(spark):
    """Two made-up files whose line numbers both start at 0."""
    out = tempfile.mkdtemp(prefix="wayfarer-rejects-")
    for name in ("first", "second"):
        folder = tempfile.mkdtemp(prefix="wayfarer-lines-")
        spark.createDataFrame([(0, name, f"{name} is no place line"), (1, name, _line(len(name)))],
                              "line_id bigint, source_file string, line string").write.parquet(f"{folder}/place_lines.parquet")
        for _ in range(2):
            jobs.load_places(spark, folder, out_dir=out)
    assert sorted(r.source_file for r in spark.read.parquet(f"{out}/rejects").collect()) == ["first", "second"]
    assert read_places(spark, f"{out}/places").count() == 2


def test_apostrophes_and_empty_tags_reload(spark):
    names = ["O'Brien", "O&apos;Brien", "O&#39;Neill", "Caf&#xE9; &amp;amp; Bar", "Plain"]
    lines = spark.createDataFrame([(i, "f", _line(i, name=n, tags="''|amenity=pub|{}")) for i, n in enumerate(names)],
                                  "line_id bigint, source_file string, line string")
    places = pl.load_places(lines)
    assert [r.name for r in places.orderBy("id").collect()] == ["O'Brien", "O'Brien", "O'Neill", "Café &amp; Bar", "Plain"]
    again = lines_src.place_line(places).select(F.col("id").alias("line_id"), F.lit("g").alias("source_file"), "line")
    cols = [c for c in pl.PLACE_COLUMNS if c != "key_value"]
    assert_same(pl.load_places(again).select(*cols).toPandas(), places.select(*cols).toPandas(), name="reload")
    kept = {r.id: r.key_value for r in pl.load_places(again).collect()}
    assert all(kept[r.id] == r.key_value for r in places.where("id <> 3").collect())
