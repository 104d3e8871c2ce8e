"""Places and searches whose names are nearly alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE
from .components import connected_components
from .proximity import distance_join


def group_doubles(places: DataFrame, more_key: tuple[str, ...] = (), link_m: float = 50.0, characters_per_edit: int = 5) -> DataFrame:
    """Group places that are stored under several ids.

    Two places are linked if they have one amenity, lie at most link_m apart, and the fewest
    characters to insert, remove or replace between their names are at most one for each
    characters_per_edit of the longer one.  Case and outer white space don't count; places without a name have no
    links.  Adds place_group, the key of the group's place with the smallest id, and n_rows.
    `more_key` names columns that tell rows of one place key apart.
    """
    node = F.struct("id", "geohash4", "amenity", *more_key)
    plain = F.lower(F.trim(F.coalesce("name", F.lit("")), F.lit(WHITESPACE)))
    rows = places.withColumns({"node": node, "plain": plain}).checkpoint()
    named = rows.where("plain <> ''")
    # Places with one name at one spot are linked to the first of them, not to each other.
    spots = named.groupBy("amenity", "plain", "lat", "lon").agg(F.min("node").alias("first"))
    same = named.join(spots, ["amenity", "plain", "lat", "lon"]).select("node", F.col("first").alias("near"))
    probes = spots.select(F.col("first").alias("near"), F.col("plain").alias("p_plain"), F.col("amenity").alias("p_amenity"),
                          F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    alike = F.levenshtein("plain", "p_plain") * characters_per_edit <= F.greatest(F.length("plain"), F.length("p_plain"))
    links = distance_join(probes, spots, link_m, keys=(("p_amenity", "amenity"),), also=F.expr("near < first") & alike)
    groups = connected_components(links.select(F.col("first").alias("node"), "near").union(same))
    grouped = rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
    sizes = grouped.groupBy("component").agg(F.count(F.lit(1)).alias("n_rows"))
    name = F.concat_ws("/", "component.geohash4", "component.amenity", "component.id").alias("place_group")
    return grouped.join(sizes, "component").select(*places.columns, name, "n_rows")


def _pieces(length: Column, edits: int) -> Column:
    """A text of this length cut into one piece more than there may be edits, so that at
    least one piece is unchanged: number, place (from 0) and size of each."""
    def start(i: int) -> Column:
        return F.floor(length * i / (edits + 1)).cast("int")

    return F.array(*[F.struct(F.lit(i).alias("piece"), start(i).alias("at"), (start(i + 1) - start(i)).alias("size")) for i in range(edits + 1)])


def _text(text: Column, at: Column, size: Column) -> Column:
    return F.substring(text, at + 1, size)


def search_misspelt(searches: DataFrame, names: DataFrame, edits: int = 2) -> DataFrame:
    """The names that a misspelt search may have meant.

    `searches` has `search`, and `names` has `name`, without repeats.  A name answers a search
    if at most `edits` single characters have to be inserted, removed or replaced between them,
    both in lower case.  Returns search, n_edits and the columns of `names`.

    Names are listed by their pieces.  A search looks for each piece only where it can have
    moved to if the pieces before it, and those after it, hold the other edits.
    """
    asked = searches.select("search", F.lower("search").alias("typed"))
    listed = names.select("*", F.lower("name").alias("meant"))
    index = listed.select("meant").distinct().select("meant", F.length("meant").alias("length"), F.inline(_pieces(F.length("meant"), edits)))
    index = index.select("meant", "length", "piece", _text(F.col("meant"), F.col("at"), F.col("size")).alias("letters"))

    looks = asked.select("typed").distinct().withColumn("length", F.explode(F.sequence(
        F.greatest(F.length("typed") - edits, F.lit(0)), F.length("typed") + edits)))
    looks = looks.select("typed", "length", F.inline(_pieces(F.col("length"), edits)))
    moved = F.length("typed") - F.col("length")
    before, after = F.col("piece"), edits - F.col("piece")
    first = F.greatest(F.col("at") - before, F.col("at") + moved - after, F.lit(0))
    last = F.least(F.col("at") + before, F.col("at") + moved + after, F.length("typed") - F.col("size"))
    places = F.when(first <= last, F.sequence(first, last))
    looks = looks.select("typed", "length", "piece", F.explode(F.array_distinct(F.transform(
        places, lambda at: _text(F.col("typed"), at, F.col("size"))))).alias("letters"))

    pairs = looks.join(index, ["length", "piece", "letters"]).select(
        "typed", "meant", F.levenshtein("typed", "meant").alias("n_edits")).where(F.col("n_edits") <= edits).distinct()
    return asked.join(pairs, "typed").join(listed, "meant").select("search", "n_edits", *names.columns)
