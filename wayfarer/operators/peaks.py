"""Spots where places crowd together, found without cells, so that no border splits one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.grid import cell_of
from .ordering import global_rank
from .proximity import METRES_PER_DEG_MAX, distance_join

# Bands of cells in which all places are neighbours.  Next to a pole, where cells are widest,
# a cell measures just under three times its height.
CELLS_PER_RADIUS = 3.2


def find_peaks(places: DataFrame, radius_m: float = 1000.0) -> DataFrame:
    """Places with more neighbours than any other place near them.

    n_pubs counts the places at most radius_m from a place, itself included.  Taken by
    n_pubs descending, then id and geohash4, a place is a peak unless an earlier peak lies
    within radius_m.  Returns rank, geohash4, id, name, lat, lon and n_pubs.

    Places are not taken one by one: in each round, every open place without an open
    earlier neighbour becomes a peak and closes its neighbours.  Each round is stored, so a
    lost executor costs one round.

    Pairs of neighbours are counted where they are found and never stored, as they grow with
    the square of the places in a crowd.  In a round only the first open place of each small
    cell is compared with its neighbours: the others of the cell have it as earlier neighbour.
    """
    # A copy of a place would be its own neighbour; the key is unique for one amenity.
    all_ = places.select(F.struct("id", "geohash4").alias("node"), "name", "lat", "lon").checkpoint()
    probes = all_.select("node", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    counts = distance_join(probes, all_.select("lat", "lon"), radius_m).groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    turn = F.struct((-F.col("n")).alias("n"), "node.id", "node.geohash4")
    open_ = all_.join(counts, "node").select(turn.alias("turn"), "lat", "lon").checkpoint()

    cell = cell_of("lat", "lon", radius_m / METRES_PER_DEG_MAX / CELLS_PER_RADIUS)
    found = open_.select("turn").limit(0)
    while not open_.isEmpty():
        first = open_.groupBy(cell).agg(F.min(F.struct("turn", "lat", "lon")).alias("f")).select(
            F.col("f.turn").alias("near"), F.col("f.lat").alias("p_lat"), F.col("f.lon").alias("p_lon")).checkpoint()
        later = distance_join(first, open_, radius_m, also=F.expr("turn < near")).select("near").distinct()
        new = first.join(later, "near", "left_anti").checkpoint()
        found = found.union(new.select("near"))
        open_ = open_.join(distance_join(new, open_, radius_m).select("turn"), "turn", "left_anti").checkpoint()
    rows = found.select(F.struct("turn.id", "turn.geohash4").alias("node"), (-F.col("turn.n")).alias("n_pubs")).join(all_, "node")
    rows = rows.select("node.geohash4", "node.id", "name", "lat", "lon", "n_pubs")
    return global_rank(rows, [F.col("n_pubs").desc(), F.col("id"), F.col("geohash4")]).select("rank", *rows.columns)
