"""Selections and summaries over `places`: by cell, by tokens, by name,
around sites, and the map's result shapes (feature lists, GeoJSON).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geohash import cell_centre, geohash
from ..functions.text import shortest_decimal
from ..session import size_at_most
from .ordering import busiest, busiest_value, global_rank
from .proximity import distance_join

# Where a visitor starts when no site is enabled (Trafalgar Square).
DEFAULT_START = (51.506712, -0.127235)
# Sides smaller than this many rows are broadcast after a size check.
BROADCAST_ROWS = 1_000_000


def _maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(df) if size_at_most(df, max_rows) else df


def label(lat="lat", lon="lon"):
    """'(lat, lon)' in shortest decimal text."""
    return F.concat(F.lit("("), shortest_decimal(lat), F.lit(", "), shortest_decimal(lon), F.lit(")"))


def places_in_cell(places: DataFrame, cell: str | None = None, amenity: str | None = "pub") -> DataFrame:
    """Places of one 4-character cell, optionally of one amenity.  Without a
    cell, the cell holding the most places is used (ties: smallest)."""
    d = places
    if cell is None:
        d = d.join(F.broadcast(busiest(places, "geohash4")), "geohash4", "left_semi")
    else:
        d = d.where(F.col("geohash4") == cell)
    if amenity is not None:
        d = d.where(F.col("amenity") == amenity)
    return d.select("geohash4", "amenity", "id", "name", "lat", "lon")


def match_any_tags(places: DataFrame, tokens=("amenity=pub", "real_ale=yes")) -> DataFrame:
    """Places holding at least one token; n_matched counts how many."""
    hits = [F.array_contains("key_value", F.lit(t)).cast("int") for t in tokens]
    n = hits[0]
    for h in hits[1:]:
        n = n + h
    return (places.where(F.arrays_overlap("key_value", F.array(*[F.lit(t) for t in tokens])))
            .select("geohash4", "amenity", "id", n.cast("int").alias("n_matched")))


def match_all_tags(places: DataFrame, tokens=None, extra=("amenity=pub",)) -> DataFrame:
    """Places holding every token.  Without `tokens`, they are the most
    frequent geohash4 among places (ties: smallest) plus `extra`; a cell
    prefix among the tokens acts as a spatial filter."""
    if tokens is None:
        cell = busiest_value(places, "geohash4")
        tokens = ([cell] if cell is not None else []) + list(extra)
        if cell is None:
            return places.where(F.lit(False)).select("geohash4", "amenity", "id", "name")
    d = places
    for t in tokens:
        d = d.where(F.array_contains("key_value", F.lit(t)))
    return d.select("geohash4", "amenity", "id", "name")


def search_names(places: DataFrame, pattern: str = r"(?i)\broyal\b", amenity: str = "pub") -> DataFrame:
    """Places of `amenity` whose decoded name matches `pattern`, ranked by
    their 9-character geohash, then id."""
    d = (places.where((F.col("amenity") == amenity) & F.col("name").rlike(pattern))
         .select("geohash4", "id", "name", "lat", "lon", geohash("lat", "lon", 9).alias("gh")))
    return global_rank(d, ["gh", "id"]).select("rank", "geohash4", "id", "name", "lat", "lon", "gh")


def site_cells(sites: DataFrame) -> DataFrame:
    return sites.select(geohash("lat", "lon", 4).alias("geohash4"), "site_name")


def places_near_sites(places: DataFrame, sites: DataFrame) -> DataFrame:
    """Places whose 4-character cell holds any site, each kept once."""
    cells = site_cells(sites).select("geohash4").distinct()
    return (places.join(_maybe_broadcast(cells), "geohash4", "left_semi")
            .select("geohash4", "amenity", "id", "name"))


def site_density(places: DataFrame, sites: DataFrame, amenity: str = "pub") -> DataFrame:
    """Per site cell, the number of places of `amenity` and the cell's site
    names (sorted, ', '-joined), ranked by count descending then cell.

    Places are counted per cell before meeting the sites, so a cell shared
    by several sites is counted once."""
    counts = (places.where(F.col("amenity") == amenity)
              .groupBy("geohash4").agg(F.count(F.lit(1)).alias("n")))
    names = site_cells(sites).groupBy("geohash4").agg(
        F.array_join(F.array_sort(F.collect_list("site_name")), ", ").alias("site_names"))
    d = counts.join(names, "geohash4")
    ranked = global_rank(d, [F.col("n").desc(), F.col("geohash4")])
    return ranked.select("geohash4", "n", "site_names", "rank")


def hotspots(places: DataFrame, token: str = "amenity=pub", n: int = 10) -> DataFrame:
    """The n 6-character cells with most places holding `token` inside the
    region given by the geohash4 holding most such places, with centres.

    The region is found first (one aggregate, one value back); the count
    per cell is then a filtered aggregate and the top n a per-task top-n."""
    tagged = places.where(F.array_contains("key_value", F.lit(token)))
    region = busiest_value(tagged, "geohash4")
    inside = tagged.where(F.array_contains("key_value", F.lit(region)) if region is not None else F.lit(False))
    counts = inside.groupBy(F.element_at("key_value", -1).alias("cell")).agg(F.count(F.lit(1)).alias("n_pubs"))
    top = counts.orderBy(F.col("n_pubs").desc(), F.col("cell")).limit(n)
    lat, lon = cell_centre(F.col("cell"))
    return top.select(F.row_number().over(Window.orderBy(F.col("n_pubs").desc(), F.col("cell"))).cast("int").alias("rank"),
                      "cell", "n_pubs", lat.alias("centre_lat"), lon.alias("centre_lon"))


def sample_cell(places: DataFrame, n: int = 20, seed: int = 42, cell: str | None = None) -> DataFrame:
    """n places of one cell chosen uniformly at random, repeatable for a
    seed: the n smallest of a seeded hash of each place key."""
    d = places
    if cell is None:
        d = d.join(F.broadcast(busiest(places, "geohash4")), "geohash4", "left_semi")
    else:
        d = d.where(F.col("geohash4") == cell)
    order = F.xxhash64(F.lit(seed), "geohash4", "amenity", "id")
    top = d.withColumn("_h", order).orderBy("_h", "geohash4", "amenity", "id").limit(n)
    return top.select("id", "name", label().alias("label"), "amenity",
                      F.element_at("key_value", -1).alias("last_token"))


def pick_sites(positions: DataFrame, sites: DataFrame, seed: int = 42) -> DataFrame:
    """One starting site per session, chosen by a seeded hash among the
    enabled sites (enabled true or unset); the default point when none is
    enabled.  Each enabled site gets about an equal share.

    Enabled sites are numbered 1..m; a session takes site
    pmod(hash(seed, session), m) + 1 through an equi-join, broadcast when the
    site count is small (it is counted first)."""
    sessions = positions.select("session_id").distinct()
    enabled = sites.where(F.coalesce(F.col("enabled"), F.lit(True))).select("site_name", "lat", "lon")
    m = enabled.count()
    if m == 0:
        return sessions.select("session_id", F.lit(None).cast("string").alias("site_name"),
                               F.lit(DEFAULT_START[0]).alias("lat"), F.lit(DEFAULT_START[1]).alias("lon"))
    order = ["site_name", "lat", "lon"]
    if m <= BROADCAST_ROWS:
        # Few sites: number them in one task and broadcast them.
        numbered = F.broadcast(enabled.withColumn("_idx", F.row_number().over(Window.orderBy(*order))))
    else:
        numbered = global_rank(enabled, order, "_idx")
    s = sessions.withColumn("_idx", (F.pmod(F.xxhash64(F.lit(seed), "session_id"), F.lit(m)) + 1).cast("int"))
    d = s.join(numbered, "_idx", "left")
    return d.select("session_id", "site_name",
                    F.coalesce(F.col("lat"), F.lit(DEFAULT_START[0])).alias("lat"),
                    F.coalesce(F.col("lon"), F.lit(DEFAULT_START[1])).alias("lon"))


def format_features(nearest: DataFrame) -> DataFrame:
    """Each position's nearest results as the map's JSON feature list, in
    rank order: name, amenity, dist_m (text, 2 decimals), lat, lon, rating."""
    item = F.struct(
        F.col("rank"),
        F.struct(F.col("name"), F.col("amenity"), F.format_string("%.2f", F.col("dist_m")).alias("dist_m"),
                 F.col("lat"), F.col("lon"), F.col("rating_label").alias("rating")).alias("f"))
    # Ranked results lie together by position, so a window collects them without sorting again.
    listed = nearest.select("position_id", "rank", F.collect_list(item).over(Window.partitionBy("position_id")).alias("_items"))
    g = listed.where("rank = 1").select("position_id", F.array_sort("_items").alias("_items"))
    feats = F.transform("_items", lambda x: x["f"])
    return g.select("position_id", F.size("_items").cast("int").alias("n_features"),
                    F.to_json(feats).alias("features"))


def multipoint(points_col: str = "_pts"):
    """GeoJSON MultiPoint text of an array of (lon, lat) structs, or NULL
    when empty; numbers in plain decimal."""
    coords = F.transform(F.col(points_col), lambda p: F.concat(
        F.lit("["), shortest_decimal(p["lon"]), F.lit(","), shortest_decimal(p["lat"]), F.lit("]")))
    text = F.concat(F.lit('{"type":"MultiPoint","coordinates":['), F.array_join(coords, ","), F.lit("]}"))
    return F.when(F.coalesce(F.size(F.col(points_col)), F.lit(0)) > 0, text)


def collect_geojson(matches: DataFrame, key) -> DataFrame:
    """Per key, the matched points as one MultiPoint sorted by lon then lat."""
    keys = [key] if isinstance(key, str) else list(key)
    return matches.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("lon", "lat"))).alias("_pts"))


def radius_geojson(places: DataFrame, sites: DataFrame, radius_m: float = 500.0,
                   token: str = "amenity=pub") -> DataFrame:
    """Per site row, the places holding `token` within radius_m as GeoJSON.

    A site row is identified by all its columns.  The matched points and
    the sites themselves (with no point) are unioned and grouped once, so
    sites without a match keep their row without a join back."""
    probes = sites.select(F.col("site_name").alias("s_name"), F.col("lat").alias("p_lat"),
                          F.col("lon").alias("p_lon"), F.col("enabled").alias("s_enabled"))
    key = ["s_name", "p_lat", "p_lon", "s_enabled"]
    cands = places.where(F.array_contains("key_value", F.lit(token))).select("id", "geohash4", "lat", "lon")
    hits = distance_join(probes, cands, radius_m).select(*key, F.struct("lon", "lat").alias("_pt"))
    empty = probes.select(*key, F.lit(None).cast("struct<lon: double, lat: double>").alias("_pt"))
    g = hits.unionByName(empty).groupBy(*key).agg(F.array_sort(F.collect_list("_pt")).alias("_pts"))
    return g.select(F.col("s_name").alias("site_name"), F.col("p_lat").alias("lat"), F.col("p_lon").alias("lon"),
                    F.size("_pts").cast("int").alias("n_points"), multipoint().alias("geojson"))


def corridor_geojson(corridor: DataFrame, routes: DataFrame, amenity: str | None = "pub") -> DataFrame:
    """Per route, the corridor matches (of `amenity`) as GeoJSON; routes with
    no match or an unreadable geometry get NULL."""
    m = corridor if amenity is None else corridor.where(F.col("amenity") == amenity)
    pts = collect_geojson(m, "route_id")
    d = routes.select("route_id").join(pts, "route_id", "left")
    return d.select("route_id", F.coalesce(F.size("_pts"), F.lit(0)).cast("int").alias("n_points"),
                    multipoint().alias("geojson"))


def corridor_geojson_by_amenity(corridor: DataFrame) -> DataFrame:
    """Per route and amenity with a match, the matched places as GeoJSON."""
    return collect_geojson(corridor, ["route_id", "amenity"]).select(
        "route_id", "amenity", F.size("_pts").cast("int").alias("n_points"), multipoint().alias("geojson"))


def search_stored_tags(places: DataFrame, postings: DataFrame, positions: DataFrame) -> DataFrame:
    """Places that hold both tokens of a search: the position's 4-character
    cell and `amenity=` with the wanted amenity.  Each distinct search is
    answered once, from the token lists."""
    searches = positions.where(F.col("amenity").isNotNull()).select(
        geohash("lat", "lon", 4).alias("search_cell"), F.col("amenity").alias("search_amenity")).distinct()
    key = ["geohash4", "amenity", "id"]
    # Places whose tokens hold a cell and an amenity, then the searches for both.
    cells = postings.where(F.length("token") == 4).select(F.col("token").alias("search_cell"), *key)
    kinds = postings.where(F.col("token").startswith("amenity=")).select(
        F.substring("token", 9, 1 << 30).alias("search_amenity"), *key)
    hits = cells.join(kinds, key).join(searches, ["search_cell", "search_amenity"])
    return hits.join(places.select(*key, "name", "lat", "lon"), key).select(
        "search_cell", "search_amenity", *key, "name", "lat", "lon")


def build_sites(sites: DataFrame) -> DataFrame:
    """The keyed sites table: one row per 9-character geohash (the smallest
    site_name wins when several share it), enabled defaulting to true."""
    d = sites.select(geohash("lat", "lon", 9).alias("geohash"), "site_name", "lat", "lon",
                     F.coalesce(F.col("enabled"), F.lit(True)).alias("enabled"))
    agg = d.groupBy("geohash").agg(F.min_by(F.struct("site_name", "lat", "lon", "enabled"),
                                            F.struct("site_name", "lat", "lon")).alias("_s"))
    return agg.select("geohash", "_s.site_name", "_s.lat", "_s.lon", "_s.enabled")
