"""Cutting points into regions of any shape.

A region is a closed line; a point is inside if a line from it to the outside crosses the
border an odd number of times, so a part that the border encircles twice is a hole.  Edges
are straight in longitude and latitude and go the short way round.

Each region is covered by cells of about a thirty-second of its size.  Points in a cell that
no edge touches are all inside or all outside, so they need no test.  Only points in a cell
at the border are tested, and only against the edges that pass their row of cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A region is this many cells wide or high, at most twice as many.
CELLS_ACROSS = 32
# Edges reach into neighbouring cells by this many degrees, against rounding.
_SLACK = 1e-9


def region_edges(regions: DataFrame, id_col: str) -> DataFrame:
    """The border of each region: x1, y1, x2, y2 with y1 < y2.  Longitudes go on beyond
    180 where a border crosses it.  Edges along a parallel are left out, as no parallel
    crosses them."""
    points = regions.select(F.col(id_col).alias("region"), F.posexplode("vertices").alias("at", "v"))
    along = Window.partitionBy("region").orderBy("at")
    step = F.coalesce(F.col("lon") - F.lag("lon").over(along), F.lit(0.0))
    turns = F.when(step > 180, -360).when(step < -180, 360).otherwise(0)
    points = points.select("region", "at", F.col("v.lon").alias("lon"), F.col("v.lat").alias("y")).withColumn("turn", turns)
    points = points.withColumn("x", F.col("lon") + F.sum("turn").over(along))
    ends = [F.coalesce(F.lead(c).over(along), F.first(c).over(along)) for c in ("x", "y")]
    edges = points.select("region", "x", "y", ends[0].alias("to_x"), ends[1].alias("to_y")).where("y <> to_y")
    up = F.col("y") < F.col("to_y")

    def pick(a: str, b: str) -> Column:
        return F.when(up, F.col(a)).otherwise(F.col(b))

    return edges.select("region", pick("x", "to_x").alias("x1"), pick("y", "to_y").alias("y1"),
                        pick("to_x", "x").alias("x2"), pick("to_y", "y").alias("y2"))


def _cells_around(level: str) -> Column:
    return F.pow(F.lit(2.0), F.col(level)).cast("long")


def _x_at(edge: Column, y: Column) -> Column:
    return edge["x1"] + (edge["x2"] - edge["x1"]) * (y - edge["y1"]) / (edge["y2"] - edge["y1"])


def _inside(edges: Column, x: Column, y: Column) -> Column:
    """Whether an odd number of edges lies west of a point."""
    west = F.filter(edges, lambda e: (e["y1"] <= y) & (y < e["y2"]) & (_x_at(e, y) < x))
    return F.size(west) % 2 == 1


def region_cells(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells and rows of cells of each region.

    Cells: region, level, col and row, turn (how often the region's longitudes have gone
    round the Earth here) and at_border.  Cells outside are left out.  Rows: region, row and
    the edges that pass it.  A cell of level n is 360 / 2^n degrees wide and high.
    """
    span = edges.groupBy("region").agg(
        F.greatest(F.max(F.greatest("x1", "x2")) - F.min(F.least("x1", "x2")), F.max("y2") - F.min("y1")).alias("span"))
    level = F.least(F.greatest(F.floor(F.log2(360.0 * CELLS_ACROSS / F.col("span"))), F.lit(0)), F.lit(30)).cast("int")
    sized = edges.join(span.select("region", level.alias("level"), (360 / F.pow(F.lit(2.0), level)).alias("size")), "region")
    size, edge = F.col("size"), F.struct("x1", "y1", "x2", "y2")
    passing = sized.select("*", F.explode(F.sequence(
        F.floor((F.col("y1") - _SLACK) / size), F.floor((F.col("y2") + _SLACK) / size))).alias("row"))
    # Where an edge enters and leaves the row.
    low, high = F.greatest("y1", F.col("row") * size), F.least("y2", (F.col("row") + 1) * size)
    ends = [F.least(F.greatest(_x_at(edge, y), F.least("x1", "x2")), F.greatest("x1", "x2")) for y in (low, high)]
    touched = F.sequence(F.floor((F.least(*ends) - _SLACK) / size), F.floor((F.greatest(*ends) + _SLACK) / size))
    rows = passing.groupBy("region", "level", "size", "row").agg(
        F.collect_list(edge).alias("edges"), F.array_sort(F.array_distinct(F.flatten(F.collect_list(touched)))).alias("border"))
    between = F.array_except(F.sequence(F.element_at("border", 1), F.element_at("border", -1)), F.col("border"))
    inner = F.filter(between, lambda c: _inside(F.col("edges"), (c + 0.5) * size, (F.col("row") + 0.5) * size))

    def cells(cols: Column, at_border: bool) -> Column:
        return F.transform(cols, lambda c: F.struct(c.alias("x"), F.lit(at_border).alias("at_border")))

    found = rows.select("region", "level", "row", F.inline(F.concat(cells(F.col("border"), True), cells(inner, False))))
    around = _cells_around("level")
    return found.select("region", "level", "row", F.pmod("x", around).alias("col"), F.floor(F.col("x") / around).alias("turn"),
                        "at_border"), rows.select("region", "row", "edges")


def clip_regions(points: DataFrame, regions: DataFrame, id_col: str = "region_id") -> DataFrame:
    """Each region's id with every point inside it.

    `regions` has id_col and `vertices`, an array of (lon, lat), which is closed from the
    last to the first.  `points` has lat and lon.  Repeated points stay repeated, and a
    point can lie in several regions.  Regions without area have no points.  Regions
    around a pole are not supported.
    """
    cells, rows = (part.checkpoint() for part in region_cells(region_edges(regions, id_col)))
    # A level for each power of two between the sizes of regions: 30 at most.
    levels = sorted(r[0] for r in cells.select("level").distinct().collect())
    placed = points.select(F.struct("*").alias("point"), F.col("lon").alias("x"), F.col("lat").alias("y"), F.explode(
        F.array(*map(F.lit, levels)) if levels else F.array().cast("array<int>")).alias("level"))
    size = 360 / _cells_around("level")
    placed = placed.withColumns({"col": F.pmod(F.floor(F.col("x") / size), _cells_around("level")), "row": F.floor(F.col("y") / size)})
    found = placed.join(cells, ["level", "col", "row"])
    # The longitude as the region's border counts it.
    x = F.col("x") + 360 * (F.col("turn") + F.when(F.col("x") < 0, 1).otherwise(0))
    tested = found.where("at_border").join(rows, ["region", "row"]).where(_inside(F.col("edges"), x, F.col("y")))
    names = [F.col("region").alias(id_col), "point.*"]
    return found.where("NOT at_border").select(*names).union(tested.select(*names))
