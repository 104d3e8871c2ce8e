"""The place line format: `<`-separated text lines, XML-escaped.

    id<timestamp<uid<lat<lon<name<tags<geohash[<rating<rating_ts]

The first eight fields come from the extract step; rating and rating time
are added later.  `tags` is a '|'-joined list of `k=v` pieces ending with
the geohash prefixes of length 3 to 6.  Text stays XML-escaped, which is
what makes '<' a safe separator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geohash import geohash
from ..functions.text import name_words, rstrip, shortest_decimal, xml_escape

FIELD_NAMES = ("id", "ts", "uid", "lat", "lon", "name", "tags", "geohash", "rating", "rating_ts")

# A progress line the extract step printed among its output.
PROGRESS_LINE = r"^N rows: [0-9]+$"
# A coordinate as the loader accepts it: optional '-', digits, '.', digits.
COORDINATE = r"^-?[0-9]+\.[0-9]+$"


def split_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add `text` (trailing white space removed), `fields` (split on '<',
    empty fields kept, trailing ones too) and `n_fields`."""
    return (lines
            .withColumn("text", rstrip(line_col))
            .withColumn("fields", F.split(F.col("text"), "<", -1))
            .withColumn("n_fields", F.size("fields")))


def field(i: int):
    """Field i (0-based) of the split line, NULL when absent."""
    return F.try_element_at(F.col("fields"), F.lit(i + 1))


def read_place_lines(lines: DataFrame) -> DataFrame:
    """Name the fields of 8- and 10-field lines; other lines give no row.

    Fields stay text exactly as written.  8-field lines get NULL rating and
    rating time.
    """
    d = split_lines(lines).where(F.col("n_fields").isin(8, 10))
    return d.select("line_id", *[field(i).alias(n) for i, n in enumerate(FIELD_NAMES)])


def reject_reason():
    """The first rule a split line breaks, or NULL for a good line."""
    return (F.when(F.col("text").rlike(PROGRESS_LINE), F.lit("progress"))
            .when(F.col("n_fields") != 10, F.lit("field_count"))
            .when(~field(3).rlike(COORDINATE) | ~field(4).rlike(COORDINATE), F.lit("coordinate")))


def validate_place_lines(lines: DataFrame) -> DataFrame:
    """One row per line: its field count and why it is rejected, if it is."""
    d = split_lines(lines)
    return d.select("line_id", F.col("n_fields").cast("int").alias("n_fields"),
                    reject_reason().alias("reject_reason"))


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read place line text files (plain or gzip) into
    (line_id, source_file, line).

    line_id numbers lines by file split and position, which is stable for a
    given set of files.
    """
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.input_file_name().alias("source_file"),
                    F.col("value").alias("line")))


def place_line(places: DataFrame) -> DataFrame:
    """Render places as 10-field lines that load back to the same rows.

    The tags field is the key_value tokens after the name words (the loader
    built key_value as name words, then cleaned tags).  Text is XML-escaped
    again, an apostrophe in the way that gives the name its stored words; numbers are written in their shortest round-trip form without
    exponent, so they parse back to the same doubles; missing values become
    empty fields.  The geohash field is the point's full hash when it starts
    with the stored 4-character cell, else the stored cell itself.
    """
    spellings = [F.replace(xml_escape("name"), F.lit("&apos;"), F.lit(a)) for a in ("&apos;", "'", "&#39;")]
    escaped_name = F.coalesce(*[F.when(F.slice("key_value", 1, F.size(name_words(s))) == name_words(s), s)
                                for s in spellings], spellings[0])
    n_words = F.size(name_words(escaped_name))
    tag_tokens = F.slice(F.col("key_value"), n_words + 1,
                         F.greatest(F.size("key_value") - n_words, F.lit(0)))
    full_hash = geohash("lat", "lon", 12)
    hash_field = F.when(F.substring(full_hash, 1, 4) == F.col("geohash4"), full_hash) \
        .otherwise(F.col("geohash4"))
    fields = [
        F.col("id").cast("string"),
        F.date_format("date_time", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.col("uid"),
        shortest_decimal("lat"),
        shortest_decimal("lon"),
        escaped_name,
        F.array_join(F.transform(tag_tokens, lambda t: F.when(t == "", "&apos;").otherwise(xml_escape(t))), "|"),
        hash_field,
        shortest_decimal("rating"),
        F.date_format("rating_ts", "yyyy-MM-dd HH:mm:ss"),
    ]
    return places.select("*", F.concat_ws("<", *[F.coalesce(c, F.lit("")) for c in fields]).alias("line"))


def write_place_lines(lines: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write a `line` column as compressed text files into a new folder
    (the path must not exist yet)."""
    lines.select("line").write.mode("errorifexists").option("compression", compression).text(path)
