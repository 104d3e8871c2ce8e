"""Distance joins and nearest searches between probes and places.

A probe is a position to answer for (a visitor position, a site).  Every
search here is one join for a whole table of probes:

1. each probe is exploded into the grid cells covering its search circle,
   and each place gets the one cell it lies in (`functions.grid`);
2. the two meet in an equi-join on the cell plus any exact-match keys the
   search has (amenity, 4-character cell, token), so only nearby candidates
   of the right kind are ever paired;
3. a bounding-box test drops most of the remaining pairs before the
   ellipsoidal distance is computed;
4. the distance filter and, for nearest searches, a per-probe top-k
   (`row_number` over a window, planned as a group limit) finish the job.

Nearest searches first find out how far each probe has to look (`with_reach`), so
their cost stays level where places are dense.

No pair of probe and place is formed unless the place lies in a cell that
the probe's circle touches, and adaptive execution splits a cell that holds
a large share of the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geodesic import add_distance
from ..functions.geohash import geohash, lat_bits, lon_bits, neighbour_cells
from ..functions.grid import band_height, cell_of, covering_cells, lon_gap, search_box
from ..functions.text import shortest_decimal
from ..session import size_at_most
from .components import connected_components


def rating_label(rating="rating"):
    """'Rating: 4.5 out of 5', or 'Rating: (not rated)'."""
    r = F.col(rating)
    return F.when(r.isNull(), F.lit("Rating: (not rated)")).otherwise(
        F.concat(F.lit("Rating: "), r.cast("string"), F.lit(" out of 5")))


def distinct_probes(positions: DataFrame, key: str = "position_id") -> DataFrame:
    """One probe per key; repeated reports of a position are copies."""
    return positions.dropDuplicates([key])


def distance_join(probes: DataFrame, places: DataFrame, radius_m: float,
                  keys: tuple[tuple[str, str], ...] = (), probe_lat="p_lat", probe_lon="p_lon",
                  also: Column | None = None) -> DataFrame:
    """All (probe, place) pairs within `radius_m` metres, with `dist_m`.

    `probes` must carry `probe_lat` / `probe_lon`; `places` carries `lat` /
    `lon`.  `keys` are extra (probe column, place column) pairs that must be
    equal; `also` is a further test on a pair, made before the distance is
    computed.  The distance is unrounded; pairs farther than the radius are
    dropped, ends included.
    """
    d = add_distance(pairs_in_box(probes, places, radius_m, keys, probe_lat, probe_lon, also), probe_lat, probe_lon, "lat", "lon")
    return d.where(F.col("dist_m") <= F.lit(radius_m))


def pairs_in_box(probes: DataFrame, places: DataFrame, radius_m: float, keys: tuple[tuple[str, str], ...] = (),
                 probe_lat="p_lat", probe_lon="p_lon", also: Column | None = None) -> DataFrame:
    """The pairs that `distance_join` measures: those that may lie within `radius_m`."""
    h = band_height(radius_m)
    p = probes.withColumn("_cell", F.explode(covering_cells(probe_lat, probe_lon, radius_m, h)))
    q = places.withColumn("_cell", cell_of("lat", "lon", h))
    cond = [p["_cell"] == q["_cell"]] + [p[a] == q[b] for a, b in keys]
    joined = p.join(q, cond, "inner").drop(q["_cell"]).drop(p["_cell"])
    dlat, dlon = search_box(F.col(probe_lat), radius_m)
    boxed = joined.where((F.abs(F.col(probe_lat) - F.col("lat")) <= dlat)
                         & (lon_gap(probe_lon, "lon") <= dlon))
    return boxed if also is None else boxed.where(also)


def top_k(pairs: DataFrame, probe_key, order, k: int) -> DataFrame:
    """Keep each probe's first k pairs in `order`, numbered from 1 as rank."""
    keys = [probe_key] if isinstance(probe_key, str) else list(probe_key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


# Cells in which places are counted are halved this often, down to a few metres.
COUNT_LEVELS = 10
# No degree of latitude, and none of longitude at the equator, is longer.
METRES_PER_DEG_MAX = 111_700.0


# How many times the reach of its searches a grid cell is high, at least.  Higher cells cut
# fewer searches into pieces, and pair each search with more places that lie too far away.
REACHES_PER_CELL = 4

# A search looks for a smaller reach if one of the largest of these cells holds so many
# times the places that are wanted.
CROWDED = 20


def _count_cells(lat: str, lon: str, radius_m: float) -> Column:
    """The cells of a point, coarse to fine, in which places are counted: level and cell.
    The first is about half a radius high."""
    first = max(1, math.ceil(math.log2(180 * METRES_PER_DEG_MAX / radius_m)) + 1)
    return F.array(*[F.struct(F.lit(level).alias("level"), (
        F.shiftleft(F.shiftright(lon_bits(lon), 30 - level), 30) + F.shiftright(lat_bits(lat), 30 - level)).alias("cell"))
        for level in range(min(first, 29), min(first + COUNT_LEVELS, 30))])


def _farthest_corner(lat: str, lon: str, level: str) -> Column:
    """An upper bound of the distance in metres from a point to any other in its cell."""
    def reach(value: Column, span: float) -> Column:
        share = value / (span / F.pow(F.lit(2.0), F.col(level)))
        within = share - F.floor(share)
        return F.greatest(within, 1 - within) * span / F.pow(F.lit(2.0), F.col(level))

    dlat, dlon = reach(F.col(lat) + 90, 180.0), reach(F.col(lon) + 180, 360.0)
    widest = F.cos(F.radians(F.greatest(F.abs(lat) - dlat, F.lit(0.0))))
    return F.sqrt(dlat * dlat + F.pow(dlon * widest, 2)) * METRES_PER_DEG_MAX


def is_crowded(cands: DataFrame, k: int, radius_m: float, keys: tuple[tuple[str, str], ...]) -> bool:
    """Whether any search has far more than k candidates close by."""
    cell = F.element_at(_count_cells("lat", "lon", radius_m), 1)["cell"]
    counts = cands.groupBy(*[c for _, c in keys], cell).agg(F.count(F.lit(1)).alias("_n"))
    return bool(counts.agg(F.max("_n") > CROWDED * k).first()[0])


def with_reach(probes: DataFrame, cands: DataFrame, probe_key: str, k: int, radius_m: float,
               keys: tuple[tuple[str, str], ...]) -> DataFrame:
    """Add `reach`: a distance, at most radius_m, within which each probe surely finds its k
    nearest candidates, if it has as many within radius_m.

    Candidates are counted in cells of many sizes.  The smallest cell around a probe that
    holds k of them bounds the search, so a search in a dense city covers a few streets.
    """
    names = [f"_k{i}" for i in range(len(keys))]
    finest = F.element_at(_count_cells("lat", "lon", radius_m), -1)["cell"]
    # Counted in the finest cells first, then summed up for the coarser ones.
    counts = cands.groupBy(*[F.col(c).alias(n) for n, (_, c) in zip(names, keys)], finest.alias("finest")).agg(
        F.count(F.lit(1)).alias("n"), F.first("lat").alias("lat"), F.first("lon").alias("lon"))
    full = (counts.select(*names, "n", F.inline(_count_cells("lat", "lon", radius_m)))
            .groupBy(*names, "level", "cell").agg(F.sum("n").alias("n")).where(F.col("n") >= k).drop("n"))
    asked = probes.select(probe_key, *[F.col(c).alias(n) for n, (c, _) in zip(names, keys)], F.inline(_count_cells("p_lat", "p_lon", radius_m)))
    best = asked.join(full, [*names, "level", "cell"]).groupBy(probe_key).agg(F.max("level").alias("_level"))
    # Distances are ranked in whole centimetres, so those that tie can be a little longer.
    reach = _farthest_corner("p_lat", "p_lon", "_level") * 1.001 + 0.02
    return probes.join(best, probe_key, "left").withColumn(
        "reach", F.least(F.coalesce(reach, F.lit(radius_m)), F.lit(radius_m))).drop("_level")


def pairs_in_reach(probes: DataFrame, places: DataFrame, radius_m: float, keys: tuple[tuple[str, str], ...]) -> DataFrame:
    """Pairs of a probe and a place that may lie within the probe's `reach`.

    Probes are dealt into classes whose reaches halve, each with a grid of its own.  Its cells
    are some reaches high, so most probes lie in one or two of them, and a probe's pairs
    come together where they are joined."""
    highest = band_height(radius_m * REACHES_PER_CELL)
    sized = probes.withColumn("_h", F.lit(highest) / F.pow(F.lit(2.0), F.floor(F.log2(radius_m / F.col("reach"))))).checkpoint()
    # At most one value for each halving of the radius.
    heights = [r[0] for r in sized.select("_h").distinct().collect()] or [highest]
    p = sized.withColumn("_cell", F.explode(covering_cells("p_lat", "p_lon", F.col("reach"), F.col("_h"))))
    q = places.select("*", F.explode(F.array(*map(F.lit, heights))).alias("_h"))
    q = q.withColumn("_cell", cell_of("lat", "lon", F.col("_h")))
    joined = p.join(q, [p["_h"] == q["_h"], p["_cell"] == q["_cell"], *[p[a] == q[b] for a, b in keys]]).drop("_h", "_cell")
    dlat, dlon = search_box("p_lat", F.col("reach"))
    return joined.where((F.abs(F.col("p_lat") - F.col("lat")) <= dlat) & (lon_gap("p_lon", "lon") <= dlon))


def nearest_k(probes: DataFrame, cands: DataFrame, probe_key: str, k: int, radius_m: float,
              keys: tuple[tuple[str, str], ...], order, rounded_below: bool,
              also: Column | None = None, sure_keys: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """The k nearest candidates of every probe, ranked by `order` (which
    starts with the distance rounded to centimetres, `dist_m`).

    Candidates are counted before they are measured, so pass them stored.
    rounded_below=False keeps candidates whose unrounded distance is at most
    `radius_m`; True keeps those whose rounded distance is below it.  `also` is a further
    test on a pair.  Candidates that equal the probe in `sure_keys` too always pass it, and
    only they are counted.
    """
    # A rounded distance below the radius means an unrounded one below it
    # plus half a centimetre.
    limit = radius_m + 0.005 if rounded_below else radius_m
    if is_crowded(cands, k, limit, keys):
        near = pairs_in_reach(with_reach(probes, cands, probe_key, k, limit, keys + sure_keys), cands, limit, keys)
        near = near if also is None else near.where(also)
    else:
        near = pairs_in_box(probes, cands, limit, keys, also=also).withColumn("reach", F.lit(limit))
    pairs = add_distance(near, "p_lat", "p_lon", "lat", "lon", nearest=(probe_key, k)).where(F.col("dist_m") <= F.col("reach"))
    pairs = pairs.withColumn("dist_m", F.round("dist_m", 2))
    if rounded_below:
        pairs = pairs.where(F.col("dist_m") < F.lit(radius_m))
    return top_k(pairs, probe_key, order, k)


def _probe_frame(positions: DataFrame, key: str = "position_id") -> DataFrame:
    return (distinct_probes(positions, key)
            .select(key, F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"),
                    *[c for c in positions.columns if c not in (key, "lat", "lon")]))


def _own_cell() -> Column:
    """The probe's 4-character cell.  The explode keeps the long expression
    from being repeated in the filters that a join key brings with it."""
    return F.explode(F.array(geohash(F.col("p_lat"), F.col("p_lon"), 4)))


def _nearest_columns(d: DataFrame) -> DataFrame:
    return d.select("position_id", F.col("rank").cast("int").alias("rank"), "id", "name",
                    F.col("p_amenity").alias("amenity"), "dist_m", "lat", "lon",
                    rating_label().alias("rating_label"))


def nearest_within(places: DataFrame, positions: DataFrame, k: int = 10,
                   radius_m: float = 5000.0) -> DataFrame:
    """The exact search: for every position, the k nearest places whose
    tokens hold 'amenity=<wanted>', within radius_m (ends included), in any
    cell.  Ranked by distance rounded to centimetres, then id, then
    geohash4; dist_m is the rounded distance."""
    return nearest_wanted(wanted_places(places), positions, k, radius_m)


def wanted_places(places: DataFrame) -> DataFrame:
    """Places by their amenity tokens, stored for any number of exact searches."""
    tokens = F.array_distinct(F.filter("key_value", lambda t: t.startswith("amenity=")))
    return places.select("geohash4", F.col("amenity").alias("place_amenity"), "id", "name",
                         "lat", "lon", "rating", F.explode(tokens).alias("token")).checkpoint()


def nearest_wanted(cands: DataFrame, positions: DataFrame, k: int = 10, radius_m: float = 5000.0) -> DataFrame:
    """nearest_within among the result of `wanted_places`."""
    return _nearest_columns(_nearest_wanted_ranked(cands, positions, k, radius_m))


def nearest_within_ranked(places: DataFrame, positions: DataFrame, k: int = 10,
                          radius_m: float = 5000.0) -> DataFrame:
    """nearest_within with the place key (geohash4, place_amenity) kept."""
    return _nearest_wanted_ranked(wanted_places(places), positions, k, radius_m)


def _nearest_wanted_ranked(cands: DataFrame, positions: DataFrame, k: int, radius_m: float) -> DataFrame:
    probes = (_probe_frame(positions)
              .where(F.col("amenity").isNotNull())
              .select("position_id", "p_lat", "p_lon", F.col("amenity").alias("p_amenity"),
                      F.concat(F.lit("amenity="), F.col("amenity")).alias("p_token")))
    return nearest_k(probes, cands, "position_id", k, radius_m, (("p_token", "token"),),
                     ["dist_m", "id", "geohash4", "place_amenity"], rounded_below=False)


def nearest_in_cell(places: DataFrame, positions: DataFrame, k: int = 10,
                    radius_m: float = 5000.0) -> DataFrame:
    """The quick search: candidates share the position's 4-character cell
    and the amenity column equals the wanted amenity; the distance rounded to
    centimetres must be below radius_m.  Places in a neighbouring cell are
    never found.  Ranked by rounded distance, then id.

    Only places within the radius can qualify, so the cell equality is joined
    together with the distance grid: a dense cell is never paired whole with
    every probe inside it.
    """
    return _nearest_columns(nearest_in_cell_ranked(places, positions, k, radius_m))


def nearest_in_cell_ranked(places: DataFrame, positions: DataFrame, k: int = 10,
                           radius_m: float = 5000.0) -> DataFrame:
    """nearest_in_cell with the place key (geohash4, place_amenity) kept."""
    probes = (_probe_frame(positions)
              .where(F.col("amenity").isNotNull())
              .select("position_id", "p_lat", "p_lon", F.col("amenity").alias("p_amenity"),
                      _own_cell().alias("p_cell")))
    cands = places.select("geohash4", "amenity", "id", "name", "lat", "lon", "rating") \
        .withColumn("place_amenity", F.col("amenity"))
    return nearest_k(probes, cands.checkpoint(), "position_id", k, radius_m,
                     (("p_cell", "geohash4"), ("p_amenity", "amenity")),
                     ["dist_m", "id", "geohash4"], rounded_below=True)


def nearest_in_neighbour_cells(places: DataFrame, positions: DataFrame, k: int = 10,
                               radius_m: float = 5000.0) -> DataFrame:
    """The quick search over the position's 4-character cell and its eight
    neighbours: candidates of the wanted amenity (the column, exactly) whose
    geohash4 is one of those cells, rounded distance below radius_m, ranked
    by rounded distance, then id, then geohash4.  Unlike nearest_in_cell it
    finds places just across a cell edge.

    Probes and places meet in the distance grid alone.  Whether the place's
    cell is one of the nine is a test on the pair, so probes are not
    multiplied.  Where the position's own cell has k places close by, they bound the search."""
    probes = (_probe_frame(positions)
              .where(F.col("amenity").isNotNull())
              .select("position_id", "p_lat", "p_lon", F.col("amenity").alias("p_amenity"),
                      neighbour_cells(F.col("p_lat"), F.col("p_lon"), 4).alias("p_cells"), _own_cell().alias("p_cell")))
    cands = places.select("geohash4", "amenity", "id", "name", "lat", "lon", "rating") \
        .withColumn("place_amenity", F.col("amenity"))
    return _nearest_columns(nearest_k(probes, cands.checkpoint(), "position_id", k, radius_m, (("p_amenity", "amenity"),),
                                      ["dist_m", "id", "geohash4"], rounded_below=True,
                                      also=F.expr("array_contains(p_cells, geohash4)"), sure_keys=(("p_cell", "geohash4"),)))


def _label(lat="lat", lon="lon"):
    """'(lat, lon)' with each number in shortest decimal text."""
    return F.concat(F.lit("("), shortest_decimal(lat), F.lit(", "), shortest_decimal(lon), F.lit(")"))


TAG_TOKENS = ("amenity=pub", "real_ale=yes")


def _tag_columns(d: DataFrame) -> DataFrame:
    return d.select("position_id", F.col("rank").cast("int").alias("rank"), "id", "name",
                    "dist_m", _label().alias("label"))


def _tag_probes(positions: DataFrame) -> DataFrame:
    return _probe_frame(positions).select("position_id", "p_lat", "p_lon")


def nearest_by_tags_in_cell(places: DataFrame, positions: DataFrame, tokens=TAG_TOKENS,
                            k: int = 10, radius_m: float = 5000.0) -> DataFrame:
    """Same-cell search on any of `tokens`; rounded distance below radius."""
    probes = _tag_probes(positions).withColumn("p_cell", _own_cell())
    cands = (places.where(F.arrays_overlap("key_value", F.array(*[F.lit(t) for t in tokens])))
             .select("geohash4", "amenity", "id", "name", "lat", "lon"))
    return _tag_columns(nearest_k(probes, cands.checkpoint(), "position_id", k, radius_m, (("p_cell", "geohash4"),),
                                  ["dist_m", "id", "amenity", "geohash4"], rounded_below=True))


def nearest_by_tags_within(places: DataFrame, positions: DataFrame, tokens=TAG_TOKENS,
                           k: int = 10, radius_m: float = 5000.0) -> DataFrame:
    """Any-cell search on any of `tokens`; unrounded distance within radius."""
    probes = _tag_probes(positions)
    cands = (places.where(F.arrays_overlap("key_value", F.array(*[F.lit(t) for t in tokens])))
             .select("geohash4", "amenity", "id", "name", "lat", "lon"))
    return _tag_columns(nearest_k(probes, cands.checkpoint(), "position_id", k, radius_m, (),
                                  ["dist_m", "id", "amenity", "geohash4"], rounded_below=False))


def nearest_by_all_tags(places: DataFrame, positions: DataFrame, tokens=TAG_TOKENS,
                        k: int = 10, radius_m: float = 5000.0) -> DataFrame:
    """Search on all of `tokens` plus the position's 4-character cell as a
    token; the cell token must be among the place's own tokens, whatever its
    stored cell.  Rounded distance below radius."""
    probes = _tag_probes(positions).withColumn("p_cell", _own_cell())
    has_all = None
    for t in tokens:
        c = F.array_contains("key_value", F.lit(t))
        has_all = c if has_all is None else has_all & c
    cell_tokens = F.array_distinct(F.filter("key_value", lambda t: F.length(t) == 4))
    cands = (places.where(has_all)
             .select("geohash4", "amenity", "id", "name", "lat", "lon",
                     F.explode(cell_tokens).alias("cell_token")))
    return _tag_columns(nearest_k(probes, cands.checkpoint(), "position_id", k, radius_m, (("p_cell", "cell_token"),),
                                  ["dist_m", "id", "amenity", "geohash4"], rounded_below=True))


def within_radius(places: DataFrame, positions: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Every place whose amenity column equals the position's amenity within
    radius_m (ends included), with the unrounded distance.  No limit."""
    probes = (_probe_frame(positions).where(F.col("amenity").isNotNull())
              .select("position_id", "p_lat", "p_lon", F.col("amenity").alias("p_amenity")))
    cands = places.select("geohash4", "amenity", "id", "lat", "lon")
    pairs = distance_join(probes, cands, radius_m, keys=(("p_amenity", "amenity"),))
    return pairs.select("position_id", "geohash4", "amenity", "id", "dist_m")


def site_nearest_pubs(places: DataFrame, sites: DataFrame, k: int = 10,
                      radius_m: float = 5000.0, token: str = "amenity=pub") -> DataFrame:
    """The k nearest places holding `token` within radius_m of each site
    (keyed by its 9-character geohash), ranked by rounded distance, id,
    geohash4."""
    probes = sites.select("geohash", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    cands = (places.where(F.array_contains("key_value", F.lit(token)))
             .select("geohash4", "amenity", "id", "name", "lat", "lon"))
    ranked = nearest_k(probes, cands.checkpoint(), "geohash", k, radius_m, (),
                       ["dist_m", "id", "geohash4", "amenity"], rounded_below=False)
    return ranked.select("geohash", F.col("rank").cast("int").alias("rank"), "id", "name", "dist_m")


def measure_distances(positions: DataFrame, sites: DataFrame, max_sites: int = 100_000) -> DataFrame:
    """Distance from every distinct position to every site.

    Every pair is wanted, so the sites are broadcast to the positions once
    their count is checked against `max_sites`; above it the pairing is a
    shuffled join.  A pair whose iteration does not settle (nearly antipodal
    points) gets a NULL distance.
    """
    probes = positions.select("position_id", "lat", "lon").dropDuplicates(["position_id"])
    s = sites.select("site_name", F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"))
    s = F.broadcast(s) if size_at_most(s, max_sites) else s
    pairs = probes.crossJoin(s)
    d = add_distance(pairs, "lat", "lon", "site_lat", "site_lon", out="dist_m")
    return d.select("position_id", "site_name", "site_lat", "site_lon", "dist_m")


def cell_edge_misses(places: DataFrame, positions: DataFrame, k: int = 10,
                     radius_m: float = 5000.0) -> DataFrame:
    """Places the exact search returns that the quick cell search does not,
    per position, with why the quick search missed them: another cell, an
    amenity column that differs from the wanted amenity, or otherwise the
    rounding edge or the top-k cut."""
    key = ["position_id", "geohash4", "place_amenity", "id"]
    exact = nearest_within_ranked(places, positions, k, radius_m).select(*key, "p_amenity", "p_lat", "p_lon")
    quick = nearest_in_cell_ranked(places, positions, k, radius_m).select(*key)
    missed = exact.join(quick, key, "left_anti")
    p_cell = geohash(F.col("p_lat"), F.col("p_lon"), 4)
    reason = (F.when(F.col("geohash4") != p_cell, F.lit("other_cell"))
              .when(F.col("place_amenity") != F.col("p_amenity"), F.lit("amenity_column"))
              .otherwise(F.lit("rank_or_rounding")))
    return missed.select("position_id", "geohash4", F.col("place_amenity").alias("amenity"), "id",
                         reason.alias("reason"))


def unanswered_searches(places: DataFrame, positions: DataFrame, radius_m: float = 5000.0) -> DataFrame:
    """Per 4-character cell and wanted amenity: the number of searches, how
    many find nothing within radius_m, and the mean distance to the nearest
    place over the others."""
    nearest = nearest_within(places, positions, 1, radius_m).select("position_id", "dist_m")
    searches = distinct_probes(positions).where(F.col("amenity").isNotNull()).select(
        "position_id", geohash(F.col("lat"), F.col("lon"), 4).alias("cell"), "amenity")
    return searches.join(nearest, "position_id", "left").groupBy("cell", "amenity").agg(
        F.count(F.lit(1)).alias("n_searches"), F.count_if(F.col("dist_m").isNull()).alias("n_unanswered"),
        F.avg("dist_m").alias("mean_nearest_m"))


def pub_areas(places: DataFrame, amenity: str = "pub", link_m: float = 300.0) -> DataFrame:
    """Places of `amenity` grouped into areas: neighbours at most link_m apart
    share one, however long the chain.  An area is named after its place with
    the smallest id (ties: smallest geohash4)."""
    pubs = places.where(F.col("amenity") == amenity).select(
        F.struct("id", "geohash4").alias("node"), "name", "lat", "lon").checkpoint()
    probes = pubs.select(F.col("node").alias("near"), F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    links = distance_join(probes, pubs.select("node", "lat", "lon"), link_m, also=F.expr("near < node"))
    groups = connected_components(links.select("node", "near"))
    named = pubs.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = named.groupBy("component").agg(F.count(F.lit(1)).alias("n_pubs"))
    return named.join(sizes, "component").select(
        "node.geohash4", "node.id", "name", F.concat_ws("/", "component.geohash4", "component.id").alias("area"), "n_pubs")
