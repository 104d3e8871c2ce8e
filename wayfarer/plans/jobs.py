"""Named jobs: each reads the raw tables from one folder and returns its
result as a DataFrame.

Every job takes `(spark, data_dir)`, where `data_dir` holds the raw Parquet
tables (`osm_nodes`, `place_lines`, `gazetteer_rows`, `review_pages`,
`visitor_positions`, `routes`, `visit_sites`).  Jobs that store tables write
them under a fresh folder in the shared `spark.checkpoint.dir` and return
what they read back, so the caller sees the stored layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import extracts as ex
from ..operators import gazetteer as gz
from ..operators import nodes as nd
from ..operators import peaks
from ..operators import places as pl
from ..operators import proximity as px
from ..operators import ratings as rt
from ..operators import routes as ro
from ..operators import search as se
from ..session import run_dir
from ..sources import osm_xml
from ..sources import place_lines as lines_src
from ..sources.tables import (append_new_places, read_current, read_if_exists, read_places, read_table,
                              replace_table, write_sorted)


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "place_lines")


def _places(spark, data_dir) -> DataFrame:
    return pl.load_places(_lines(spark, data_dir))


def _stored_places(spark, data_dir) -> DataFrame:
    """Places stored by cell, for searches that pass over them more than once."""
    path = run_dir(spark, "places")
    append_new_places(_places(spark, data_dir), path)
    return read_places(spark, path)


def _positions(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "visitor_positions")


def _sites(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "visit_sites")


def _nodes(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "osm_nodes")


def _gazetteer(spark, data_dir) -> DataFrame:
    g, _ = gz.load_gazetteer(read_table(spark, data_dir, "gazetteer_rows"))
    return g


# ---- place lines -------------------------------------------------------

def read_place_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines split into named text fields (8- and 10-field lines)."""
    return lines_src.read_place_lines(_lines(spark, data_dir))


def validate_place_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its field count and reject reason."""
    return lines_src.validate_place_lines(_lines(spark, data_dir))


def build_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.build_tokens(_lines(spark, data_dir))


def derive_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.derive_attributes(_lines(spark, data_dir))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.load_report(_lines(spark, data_dir))


def load_places(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw lines, quarantine rejects, append new keys to the
    stored places table and return the stored table.

    Every line is judged once and that result is checkpointed to the
    shared folder, so the quarantine and the places table are both cut from
    one parse of the raw text.  Lines already quarantined are not added
    again, nor are stored keys."""
    out = out_dir or run_dir(spark, "load_places")
    judged = pl.judge_place_lines(_lines(spark, data_dir)).checkpoint(eager=True)
    rows, rejects = pl.split_judged(judged)
    _quarantine(spark, rejects, f"{out}/rejects")
    places = pl.latest_per_key(rows.drop("source_file")).select(*pl.PLACE_COLUMNS)
    append_new_places(places, f"{out}/places")
    return read_places(spark, f"{out}/places").select(*pl.PLACE_COLUMNS)


def _quarantine(spark: SparkSession, rejects: DataFrame, path: str) -> None:
    """Keep rejected lines with their reason.  A line is known by its file,
    number and text, as every load numbers its lines anew."""
    stored = read_if_exists(spark, path)
    if stored is not None:
        rejects = rejects.join(stored, ["source_file", "line_id", "line"], "left_anti")
    rejects.select("line_id", "source_file", "line", "reason").write.mode("append").parquet(path)


def write_places_partitioned(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store places by 2-character cell, sorted by key, and read them back."""
    out = out_dir or run_dir(spark, "places")
    append_new_places(_places(spark, data_dir), f"{out}/places")
    return read_places(spark, f"{out}/places").select(
        "geohash2", "geohash4", "amenity", "id", "name", "lat", "lon")


def merge_places(spark: SparkSession, stored_lines: DataFrame, new_lines: DataFrame,
                 out_dir: str | None = None) -> DataFrame:
    """Load `stored_lines` as the stored places table, then merge
    `new_lines` into it: stored keys keep their row, new keys are appended.
    Returns the merged table with `origin` ('stored' or 'new') per key."""
    out = out_dir or run_dir(spark, "merge_places")
    # Each line is parsed once.
    stored_rows, new_rows = (pl.clean_place_lines(lines)[0].drop("source_file").checkpoint() for lines in (stored_lines, new_lines))
    merged = pl.dedupe_places(new_rows, stored_rows)
    append_new_places(pl.latest_per_key(stored_rows).select(*pl.PLACE_COLUMNS), f"{out}/places")
    append_new_places(merged.where(F.col("origin") == "new").select(*pl.PLACE_COLUMNS), f"{out}/places")
    table = read_places(spark, f"{out}/places")
    origin = merged.select(*pl.PLACE_KEY, "origin")
    return table.join(origin, list(pl.PLACE_KEY)).select(
        "geohash4", "amenity", "id", "date_time", "name", "lat", "lon", "rating", "origin")


def token_postings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the token postings sorted by token and read them back."""
    out = out_dir or run_dir(spark, "postings")
    write_sorted(pl.token_postings(_places(spark, data_dir)), f"{out}/postings",
                 ["token", "geohash4", "amenity", "id"])
    return spark.read.parquet(f"{out}/postings")


def write_place_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write loaded places as gzip 10-field lines; return the lines read
    back with their key."""
    out = out_dir or run_dir(spark, "place_lines_out")
    rendered = lines_src.place_line(_places(spark, data_dir))
    lines_src.write_place_lines(rendered, f"{out}/lines")
    back = lines_src.read_line_files(spark, f"{out}/lines")
    return back.select("line_id", "line")


# ---- map nodes ---------------------------------------------------------

def named_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return nd.named_nodes(_nodes(spark, data_dir))


def clip_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return nd.clip_bbox(_nodes(spark, data_dir), *nd.EUROPE_BOX).select("node_id", "version", "lat", "lon")


def cap_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return nd.cap_nodes(_nodes(spark, data_dir), 1000)


def flatten_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return nd.flatten_tags(_nodes(spark, data_dir))


def extract_place_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One 8-field line per current named node, written as gzip text.  The lines are
    made once, into a stored table that the text files are written from."""
    out = out_dir or run_dir(spark, "extract")
    nd.extract_place_lines(_nodes(spark, data_dir)).write.parquet(f"{out}/table")
    lines = spark.read.parquet(f"{out}/table")
    lines_src.write_place_lines(lines, f"{out}/lines")
    return lines


def build_node_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store node documents as a table sorted by (geo_20km, id) and as JSON
    lines; return the table read back."""
    out = out_dir or run_dir(spark, "node_docs")
    docs = nd.node_documents(_nodes(spark, data_dir)).withColumn("obj", F.parse_json("doc")).drop("doc")
    write_sorted(docs, f"{out}/table", ["geo_20km", "id"])
    stored = spark.read.parquet(f"{out}/table").select(
        "id", "geo_20km", "ts", "lat", "lon", F.to_json("obj").alias("doc"))
    stored.select("doc").write.mode("errorifexists").option("compression", "gzip").text(f"{out}/json")
    return stored


def apply_node_update(spark: SparkSession, nodes: DataFrame, update: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Bring stored nodes up to date and list the places that changed.

    The stored table keeps the current version of each node, so applying the same
    update again leaves it as it is.  It is a versioned table: readers of the former
    version are not disturbed, and `read_current` sees the new one."""
    table = f"{out_dir or run_dir(spark, 'node_update')}/nodes"
    stored = read_if_exists(spark, table)
    if stored is None:
        replace_table(nd.current_versions(nodes), table)
    before = read_current(spark, table)
    replace_table(nd.current_versions(before.unionByName(update)), table)
    return nd.place_changes(before, read_current(spark, table))


def clip_extract(spark: SparkSession, path: str, box=nd.EUROPE_BOX, out_dir: str | None = None) -> DataFrame:
    """Cut a box out of the XML extract at `path`, a file or a folder of files, and write
    it as a new, compressed extract.  Returns the new extract's elements."""
    out = out_dir or run_dir(spark, "clip_extract")
    osm_xml.read_osm_elements(spark, path).write.parquet(f"{out}/elements")
    clipped = ex.clip_elements(spark.read.parquet(f"{out}/elements"), *box)
    osm_xml.write_osm_elements(clipped, f"{out}/extract")
    return osm_xml.read_osm_elements(spark, f"{out}/extract/*").select(
        "kind", "id", "version", F.size("refs").alias("n_refs"), "tags")


# ---- gazetteer ---------------------------------------------------------

def read_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return gz.type_gazetteer(read_table(spark, data_dir, "gazetteer_rows"))


def load_gazetteer(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and deduplicate the gazetteer, store it sorted by geohash7 with
    the reject counts beside it, and return the stored table."""
    out = out_dir or run_dir(spark, "gazetteer")
    g, rejects = gz.load_gazetteer(read_table(spark, data_dir, "gazetteer_rows"))
    write_sorted(g, f"{out}/gazetteer", ["geohash7", "name", "city"])
    rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/gazetteer")


def dedupe_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return gz.dedupe_report(read_table(spark, data_dir, "gazetteer_rows"))


def dedupe_gazetteer_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose (geohash7, name, city) was probably seen before are
    dropped.  The grouping is exact, which is the approximate result with no
    false drops; the shuffle spills to disk, so no in-memory filter is
    needed."""
    return gz.dedupe_report(read_table(spark, data_dir, "gazetteer_rows")).select(
        "geohash7", "name", "city", "osm_id")


def dominant_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return gz.dominant_city(_gazetteer(spark, data_dir))


def cell_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return gz.cell_terms(gz.word_counts(_gazetteer(spark, data_dir)), 7)


def top_cell_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return gz.top_cell_terms(gz.word_counts(_gazetteer(spark, data_dir)), 6, 4)


def _locality(spark, data_dir, variant):
    probes = _positions(spark, data_dir).dropDuplicates(["position_id"])
    out = gz.locality_terms(probes, _gazetteer(spark, data_dir), "position_id", variant)
    return out.select("position_id", "terms") if variant == "v2" else out


def locality_terms_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    return _locality(spark, data_dir, "v2")


def locality_terms_v3(spark: SparkSession, data_dir: str) -> DataFrame:
    return _locality(spark, data_dir, "v3")


def locality_terms_v4(spark: SparkSession, data_dir: str) -> DataFrame:
    return _locality(spark, data_dir, "v4")


def locality_terms_v5(spark: SparkSession, data_dir: str) -> DataFrame:
    return _locality(spark, data_dir, "v5")


def locality_terms_v6(spark: SparkSession, data_dir: str) -> DataFrame:
    return _locality(spark, data_dir, "v6")


def locality_terms_for_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return gz.locality_terms(_places(spark, data_dir), _gazetteer(spark, data_dir),
                             ["geohash4", "amenity", "id"], "v6")


# ---- ratings and enrichment ---------------------------------------------

def rating_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.rating_queries(_lines(spark, data_dir))


def extract_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.extract_ratings(read_table(spark, data_dir, "review_pages"))


def attach_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.attach_ratings(_lines(spark, data_dir), read_table(spark, data_dir, "review_pages"))


def backfill_city(spark: SparkSession, data_dir: str) -> DataFrame:
    cities = gz.dominant_city(_gazetteer(spark, data_dir)).select("geohash5", "city")
    return rt.backfill_city(_lines(spark, data_dir), cities)


def enrich_place_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """8-field lines get a city where missing and then a rating, giving
    loadable 10-field lines; 10-field lines only get the city."""
    lines = _lines(spark, data_dir)
    cities = gz.dominant_city(_gazetteer(spark, data_dir)).select("geohash5", "city")
    with_city = rt.backfill_city(lines, cities)
    rated = rt.attach_ratings(with_city, read_table(spark, data_dir, "review_pages"))
    ten = lines_src.split_lines(with_city).where(F.col("n_fields") == 10).select("line_id", "line")
    return rated.unionByName(ten)


def nodes_to_places(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole load in one job: current named nodes near the visit sites
    become place lines, get a city and a rating, are cleaned and appended to
    the stored places table.  Lines that are rejected go to the quarantine."""
    out = out_dir or run_dir(spark, "nodes_to_places")
    nodes = _nodes(spark, data_dir)
    cells = se.site_cells(_sites(spark, data_dir)).select("geohash4").distinct()
    lines = nd.extract_place_lines(nodes).select(
        F.col("node_id").alias("line_id"), F.lit("osm_nodes").alias("source_file"), "line")
    lines = lines.withColumn("geohash4", F.substring(F.element_at(F.split("line", "<"), -1), 1, 4)) \
        .join(F.broadcast(cells), "geohash4", "left_semi").drop("geohash4")
    cities = gz.dominant_city(_gazetteer(spark, data_dir)).select("geohash5", "city")
    rated = rt.attach_ratings(rt.backfill_city(lines, cities), read_table(spark, data_dir, "review_pages"))
    judged = pl.judge_place_lines(rated.withColumn("source_file", F.lit("osm_nodes"))).checkpoint()
    rows, rejects = pl.split_judged(judged)
    _quarantine(spark, rejects, f"{out}/rejects")
    append_new_places(pl.latest_per_key(rows.drop("source_file")).select(*pl.PLACE_COLUMNS), f"{out}/places")
    return read_places(spark, f"{out}/places").select(*pl.PLACE_COLUMNS)


# ---- searches ----------------------------------------------------------

def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geohash cells of every visitor position at precisions 3-7, 9 and 12."""
    from ..functions.geohash import with_cells
    pos = _positions(spark, data_dir).select("position_id", "lat", "lon")
    return with_cells(pos, (3, 4, 5, 6, 7, 9, 12))


def nearest_within(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.nearest_within(_places(spark, data_dir), _positions(spark, data_dir))


def nearest_in_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.nearest_in_cell(_places(spark, data_dir), _positions(spark, data_dir))


def nearest_in_neighbour_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quick cell search widened to the 8 neighbouring 4-character cells."""
    return px.nearest_in_neighbour_cells(_places(spark, data_dir), _positions(spark, data_dir))


def nearest_by_tags_in_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.nearest_by_tags_in_cell(_places(spark, data_dir), _positions(spark, data_dir))


def nearest_by_tags_within(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.nearest_by_tags_within(_places(spark, data_dir), _positions(spark, data_dir))


def nearest_by_all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.nearest_by_all_tags(_places(spark, data_dir), _positions(spark, data_dir))


def within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.within_radius(_places(spark, data_dir), _positions(spark, data_dir))


def cell_edge_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.cell_edge_misses(_places(spark, data_dir), _positions(spark, data_dir))


def unanswered_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where visitors search and find nothing near."""
    return px.unanswered_searches(_places(spark, data_dir), _positions(spark, data_dir))


def pub_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pubs in connected areas, each pub within 300 m of another of its area."""
    return px.pub_areas(_places(spark, data_dir))


def pub_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spots where pubs crowd together, whatever cells they lie in."""
    return peaks.find_peaks(_places(spark, data_dir).where("amenity = 'pub'"))


def search_stored_tags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer the visitors' searches by cell and amenity from stored tables:
    the token lists give the places, the places table their columns."""
    out = out_dir or run_dir(spark, "stored_search")
    append_new_places(_places(spark, data_dir), f"{out}/places")
    places = read_places(spark, f"{out}/places")
    write_sorted(pl.token_postings(places), f"{out}/postings", ["token", "geohash4", "amenity", "id"])
    return se.search_stored_tags(places, spark.read.parquet(f"{out}/postings"), _positions(spark, data_dir))


def measure_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.measure_distances(_positions(spark, data_dir), _sites(spark, data_dir))


def format_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.format_features(px.nearest_within(_places(spark, data_dir), _positions(spark, data_dir)))


def build_sites(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the keyed sites table and make it the stored one as a whole;
    return the stored table as readers now see it."""
    out = out_dir or run_dir(spark, "sites")
    replace_table(se.build_sites(_sites(spark, data_dir)), f"{out}/sites")
    return read_current(spark, f"{out}/sites")


def site_nearest_pubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.site_nearest_pubs(_places(spark, data_dir), se.build_sites(_sites(spark, data_dir)))


def places_in_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.places_in_cell(_stored_places(spark, data_dir), None, "pub")


def match_any_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.match_any_tags(_places(spark, data_dir))


def match_all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.match_all_tags(_stored_places(spark, data_dir))


def search_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.search_names(_places(spark, data_dir))


def places_near_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.places_near_sites(_places(spark, data_dir), _sites(spark, data_dir))


def site_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.site_density(_places(spark, data_dir), _sites(spark, data_dir))


def hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.hotspots(_stored_places(spark, data_dir))


def pick_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.pick_sites(_positions(spark, data_dir), _sites(spark, data_dir))


def sample_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.sample_cell(_stored_places(spark, data_dir))


def radius_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.radius_geojson(_places(spark, data_dir), _sites(spark, data_dir))


# ---- routes ------------------------------------------------------------

def read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ro.read_routes(read_table(spark, data_dir, "routes"))


def within_corridor(spark: SparkSession, data_dir: str) -> DataFrame:
    return ro.within_corridor(_places(spark, data_dir), read_table(spark, data_dir, "routes"))


def route_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places along each route in walking order, with their ratings."""
    return ro.route_guide(_stored_places(spark, data_dir), read_table(spark, data_dir, "routes"))


def corridor_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    routes = read_table(spark, data_dir, "routes")
    return se.corridor_geojson(ro.within_corridor(_places(spark, data_dir), routes), routes)


def corridor_geojson_by_amenity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places along each route as one MultiPoint for each amenity."""
    return se.corridor_geojson_by_amenity(within_corridor(spark, data_dir))
