"""Cleaning place lines into the keyed `places` table.

`places` is keyed by (geohash4, amenity, id); every search reads it.  The
loader validates each line, builds the search token bag `key_value` (name
words, then cleaned tags, ending with the geohash prefixes), derives the
amenity and the address search hints, and keeps one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import ADDRESS_TAG, clean_tag, name_words, tag_pieces, xml_unescape
from ..sources.place_lines import field, reject_reason, split_lines

PLACE_KEY = ("geohash4", "amenity", "id")
PLACE_COLUMNS = ("geohash4", "amenity", "id", "date_time", "uid", "name", "lat", "lon",
                 "key_value", "search_hints", "rating", "rating_ts")

# An edit time has a full date and a time of day; a cast alone would accept
# a year, and read a bare time as today's.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:?[0-9]{2})?$"


def cleaned_tags(tags_field) -> "F.Column":
    return F.transform(tag_pieces(tags_field), clean_tag)


def amenity_of(tags) -> "F.Column":
    """Value of the last tag starting with 'amenity' (up to any second '='),
    '' when there is no such tag or it has no '='."""
    last = F.try_element_at(F.filter(tags, lambda t: t.startswith("amenity")), F.lit(-1))
    return F.coalesce(F.split_part(last, F.lit("="), F.lit(2)), F.lit(""))


def search_hints_of(tags) -> "F.Column":
    hinted = F.filter(tags, lambda t: ~t.startswith("amenity") & t.rlike(ADDRESS_TAG))
    return F.array_join(F.transform(hinted, lambda t: F.regexp_extract(t, ADDRESS_TAG, 1)), " ")


def _tokenizable(lines: DataFrame) -> DataFrame:
    return split_lines(lines).where(F.col("n_fields").isin(8, 10))


def build_tokens(lines: DataFrame) -> DataFrame:
    """The search token bag of each 8- or 10-field line: name words (of the
    still-escaped name), then every non-empty cleaned tag, repeats kept."""
    d = _tokenizable(lines)
    return d.select("line_id", F.concat(name_words(field(5)), cleaned_tags(field(6))).alias("tokens"))


def derive_attributes(lines: DataFrame) -> DataFrame:
    """amenity and search_hints of each 8- or 10-field line."""
    d = _tokenizable(lines).withColumn("tags", cleaned_tags(field(6)))
    return d.select("line_id", amenity_of(F.col("tags")).alias("amenity"),
                    search_hints_of(F.col("tags")).alias("search_hints"))


def judge_place_lines(lines: DataFrame) -> DataFrame:
    """Every raw line once, with `reason` (NULL for a good line) and, for
    good lines, the cleaned place columns.

    reason is progress, field_count, coordinate, or id / date_time when those
    fields do not parse.  Columns: the place columns, line_id, source_file,
    line, reason.
    """
    d = split_lines(lines)
    d = d.withColumns({
        "reason": reject_reason(),
        "id_v": field(0).try_cast("long"),
        "date_time_v": F.when(field(1).rlike(ISO_TIME), field(1).try_cast("timestamp")),
    })
    d = d.withColumn("reason", F.coalesce(
        F.col("reason"),
        F.when(F.col("id_v").isNull(), F.lit("id")),
        F.when(F.col("date_time_v").isNull(), F.lit("date_time"))))
    good = F.col("reason").isNull()
    d = d.withColumn("tags", F.when(good, cleaned_tags(field(6))))
    return d.select(
        F.when(good, F.substring(field(7), 1, 4)).alias("geohash4"),
        F.when(good, amenity_of(F.col("tags"))).alias("amenity"),
        F.col("id_v").alias("id"),
        F.col("date_time_v").alias("date_time"),
        F.when(good, field(2)).alias("uid"),
        F.when(good, xml_unescape(field(5))).alias("name"),
        F.when(good, field(3).cast("double")).alias("lat"),
        F.when(good, field(4).cast("double")).alias("lon"),
        F.when(good, F.concat(name_words(field(5)), F.col("tags"))).alias("key_value"),
        F.when(good, search_hints_of(F.col("tags"))).alias("search_hints"),
        F.when(good, F.nullif(field(8), F.lit("")).try_cast("double")).alias("rating"),
        F.when(good, F.nullif(field(9), F.lit("")).try_cast("timestamp_ntz")).alias("rating_ts"),
        "line_id", "source_file", "line", "reason",
    )


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned place rows with line_id and source_file, rejected lines with
    line_id, source_file, line and reason)."""
    rows = judged.where(F.col("reason").isNull()).drop("line", "reason")
    rejects = judged.where(F.col("reason").isNotNull()).select("line_id", "source_file", "line", "reason")
    return rows, rejects


def clean_place_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into cleaned place rows and rejected lines.

    Returns (rows, rejects).  rows has the place columns plus line_id and
    source_file, one row per good line (not yet one per key).  rejects has
    line_id, source_file, line and reason: progress, field_count,
    coordinate, or id / date_time when those fields do not parse.
    """
    return split_judged(judge_place_lines(lines))


def latest_per_key(rows: DataFrame, key=PLACE_KEY, extra=("line_id",)) -> DataFrame:
    """One row per key: the latest date_time wins, then the highest line_id.

    One `max_by` per column, all under the same ordering (unique, since
    line_id is), so every column comes from the same winning row.  Kept
    apart, a column nobody reads is pruned together with the parsing that
    produces it.  `max_by` combines map-side, so a key repeated in a third
    of all rows is reduced inside each task before the shuffle.
    """
    order = F.struct("date_time", *extra)
    cols = [c for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(*[F.max_by(c, order).alias(c) for c in cols])


def load_places(lines: DataFrame) -> DataFrame:
    """The places table from raw lines: cleaned, one row per key."""
    rows, _ = clean_place_lines(lines)
    return latest_per_key(rows.drop("source_file")).select(*PLACE_COLUMNS)


def dedupe_places(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge new place rows into stored ones; stored rows win.

    Each side is first reduced to one row per key (latest date_time, then
    highest line_id).  New keys are those absent from the stored side; the
    result carries `origin` = 'stored' or 'new'.
    """
    stored1 = latest_per_key(stored).withColumn("origin", F.lit("stored"))
    new1 = latest_per_key(new_rows).join(stored1.select(*PLACE_KEY), list(PLACE_KEY), "left_anti")
    return stored1.unionByName(new1.withColumn("origin", F.lit("new")))


def token_postings(places: DataFrame) -> DataFrame:
    """One row per distinct (token, geohash4, amenity, id)."""
    return places.select(F.explode(F.array_distinct("key_value")).alias("token"), *PLACE_KEY)


def load_report(lines: DataFrame) -> DataFrame:
    """Lines per (source_file, reason), 'good' for accepted lines, with the
    number of distinct ids (text before the first '<') among them."""
    d = split_lines(lines).withColumn("reason", F.coalesce(reject_reason(), F.lit("good")))
    d = d.withColumn("first_field", F.substring_index(F.col("text"), "<", 1))
    return d.groupBy("source_file", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("first_field").alias("n_ids"))
