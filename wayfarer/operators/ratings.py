"""Enriching place lines: a missing city from the gazetteer, and a star
rating read from saved review search pages.

Each unrated place has a review search string (its name and address
values, form-encoded).  Saved result pages carry that string; the first
rating element of a page gives the place's rating.  Lines are then widened
from 8 to 10 fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import ADDRESS_TAG, clean_tag, form_encode, tag_pieces
from ..sources.place_lines import field, split_lines

# The rating element: the first span whose class is exactly 'csrc sc_rc1'.
RATING_SPAN = r"""<span\s[^>]*?\bclass\s*=\s*(["'])csrc sc_rc1\1[^>]*>"""
# Its label: 'Star Rating: x out of 5' with x a digit, optionally '.' or ','
# and one more digit.
RATING_LABEL = r"""\baria-label\s*=\s*"Star Rating: ([0-9](?:[.,][0-9])?) out of 5"""
# The time a rating was obtained, standing in for the wall clock.
DEFAULT_AS_OF = "2026-12-31T00:00:00"


def _eight_field(lines: DataFrame) -> DataFrame:
    return split_lines(lines).where(F.col("n_fields") == 8)


def query_terms():
    """The name field as written, then the non-empty address values of the
    cleaned tags, in tag order."""
    tags = F.transform(tag_pieces(field(6)), clean_tag)
    hinted = F.filter(tags, lambda t: t.rlike(ADDRESS_TAG))
    values = F.transform(hinted, lambda t: F.regexp_extract(t, ADDRESS_TAG, 1))
    return F.concat(F.array(field(5)), values)


def rating_queries(lines: DataFrame) -> DataFrame:
    """The review search string of each 8-field line."""
    return _eight_field(lines).select("line_id", field(0).alias("id"), _query().alias("query"))


def _query():
    return form_encode(F.array_join(query_terms(), " "))


def extract_ratings(pages: DataFrame) -> DataFrame:
    """The star rating of each saved page, or NULL.

    Only the first rating element counts; a malformed first one gives NULL
    even when a valid one follows.  A comma decimal is read as a point.
    """
    span = F.regexp_extract("html", RATING_SPAN, 0)
    label = F.regexp_extract(span, RATING_LABEL, 1)
    rating = F.when(label != "", F.translate(label, ",", ".").try_cast("double"))
    return pages.select("page_id", "query", "fetched_at", rating.alias("rating"))


def latest_rating_per_query(pages: DataFrame) -> DataFrame:
    """One rating per query: the latest fetched page decides (ties: highest
    page_id), even when its rating is NULL."""
    r = extract_ratings(pages)
    return r.groupBy("query").agg(
        F.max_by("rating", F.struct("fetched_at", "page_id")).alias("rating"))


def attach_ratings(lines: DataFrame, pages: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Widen every 8-field line to 10 fields: the rating with one decimal
    and `as_of`, or two empty fields when no page or rating is found.
    One output row per input line."""
    d = _eight_field(lines).select("line_id", "text", _query().alias("query"))
    d = d.join(latest_rating_per_query(pages), "query", "left")
    tail = F.when(F.col("rating").isNotNull(),
                  F.concat(F.lit("<"), F.format_string("%.1f", F.col("rating")), F.lit("<"), F.lit(as_of))
                  ).otherwise(F.lit("<<"))
    return d.select("line_id", F.concat(F.col("text"), tail).alias("line"))


def backfill_city(lines: DataFrame, cities: DataFrame) -> DataFrame:
    """Give lines without an 'addr:city=' tag one holding the dominant city
    of their 5-character cell (the second-to-last tag piece), or an empty
    one when the cell has no gazetteer rows.

    `cities` is one row per cell: (geohash5, city).  Lines with 8 or 10
    fields are kept, one row each.
    """
    d = split_lines(lines).where(F.col("n_fields").isin(8, 10))
    d = d.withColumn("tags", field(6))
    d = d.withColumn("_has_city", F.col("tags").contains("addr:city="))
    pieces = F.split(F.col("tags"), r"\|", -1)
    # Lines that have a city match no cell; a key of their own keeps them from
    # meeting in one task.
    d = d.withColumn("_cell", F.when(F.col("_has_city"), F.concat(F.lit("#"), F.col("line_id")))
                     .otherwise(F.try_element_at(pieces, F.lit(-2))))
    c = cities.select(F.col("geohash5").alias("_cell"), F.col("city").alias("_city"))
    d = d.join(c, "_cell", "left")
    new_tags = F.when(F.col("_has_city"), F.col("tags")).otherwise(
        F.concat(F.lit("addr:city="), F.coalesce(F.col("_city"), F.lit("")), F.lit("|"), F.col("tags")))
    fields = F.concat(F.slice("fields", 1, 6), F.array(new_tags),
                      F.slice("fields", 8, F.col("n_fields") - 7))
    return d.select("line_id", F.array_join(fields, "<").alias("line"))
