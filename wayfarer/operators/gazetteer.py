"""The gazetteer: place names by cell, and describing positions in words.

Raw rows come from a 23-column TSV read as text.  The stored gazetteer
keeps rows with valid coordinates, a name and a city, adds 5-, 6- and
7-character cells and keeps one row per (geohash7, name, city).

Words of a row are its lower-cased name and city split on single spaces,
so punctuation and empty words survive.  Per-cell word tables feed the
locality lookup, which describes a position by the words of its finest
cell that has any rows, falling back to coarser cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geohash import geohash

GAZETTEER_COLUMNS = (
    "name", "alternative_names", "osm_type", "osm_id", "osm_class", "the_type", "lon", "lat",
    "place_rank", "importance", "street", "city", "county", "state", "country", "country_code",
    "display_name", "west", "south", "east", "north", "wikidata", "wikipedia")
LONG_COLUMNS = ("osm_id", "place_rank")
DOUBLE_COLUMNS = ("lon", "lat", "importance", "west", "south", "east", "north")
BOX_COLUMNS = ("lon", "lat", "west", "south", "east", "north")

# Number text accepted when typing raw rows: plain or exponent decimal
# notation with '.' as the point, nothing around it.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Coordinates the loader accepts: optional '-', digits, '.', digits.
COORDINATE_TEXT = r"^-?[0-9]+\.[0-9]+$"


def read_gazetteer_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The raw 23-column TSV, all text.  Each file has a header row; a value that
    holds a tab, a quote or a line break is quoted, and empty fields are NULL."""
    schema = ", ".join(f"{c} string" for c in GAZETTEER_COLUMNS)
    return spark.read.csv(path, sep="\t", header=True, quote='"', escape='"', schema=schema,
                          multiLine=True, enforceSchema=True, maxCharsPerColumn=-1)


def _typed(c: str):
    v = F.col(c)
    if c in LONG_COLUMNS:
        return F.when(v.rlike(INTEGER_TEXT), v.try_cast("long")).alias(c)
    if c in DOUBLE_COLUMNS:
        return F.when(v.rlike(DECIMAL_TEXT), v.try_cast("double")).alias(c)
    return F.nullif(v, F.lit("")).alias(c)


def type_gazetteer(raw: DataFrame) -> DataFrame:
    """Type raw rows by position; bad or empty values become NULL, no row
    is dropped."""
    return raw.select(*[_typed(c) for c in GAZETTEER_COLUMNS])


def _words(*cols):
    return F.concat(*[F.split(F.lower(F.col(c)), " ", -1) for c in cols])


def clean_gazetteer(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate and clean raw rows; returns (clean rows, reject counts).

    Rows need all six coordinates as decimals; then empty text becomes NULL,
    alternative names are rewritten, rows without name or city are dropped,
    numbers are typed and the 5/6/7-character cells added.  Not yet one row
    per key; see `dedupe_gazetteer`.
    """
    ok_coords = None
    for c in BOX_COLUMNS:
        t = F.coalesce(F.col(c).rlike(COORDINATE_TEXT), F.lit(False))
        ok_coords = t if ok_coords is None else ok_coords & t
    d = raw.withColumn("_ok", ok_coords)
    d = d.select("_ok", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in GAZETTEER_COLUMNS])
    d = d.withColumn("alternative_names", F.when(
        F.col("alternative_names").isNull(), F.concat(F.col("name"), F.lit(" ")))
        .otherwise(F.regexp_replace("alternative_names", r",\s*", " ")))
    d = d.withColumn("_reason", F.when(~F.col("_ok"), F.lit("coordinate"))
                     .when(F.col("name").isNull(), F.lit("no_name"))
                     .when(F.col("city").isNull(), F.lit("no_city")))
    rejects = d.where(F.col("_reason").isNotNull()).groupBy(F.col("_reason").alias("reason")).count()
    good = d.where(F.col("_reason").isNull())
    typed = good.select(*[
        F.col(c).try_cast("long").alias(c) if c in LONG_COLUMNS
        else F.col(c).try_cast("double").alias(c) if c in DOUBLE_COLUMNS
        else F.col(c) for c in GAZETTEER_COLUMNS])
    gh = geohash("lat", "lon", 7)
    typed = typed.withColumns({"geohash5": F.substring(gh, 1, 5), "geohash6": F.substring(gh, 1, 6),
                               "geohash7": gh})
    return typed, rejects


def dedupe_gazetteer(rows: DataFrame, order_col: str = "osm_id") -> DataFrame:
    """One row per (geohash7, name, city), compared as exact text; the row
    with the lowest `order_col` is kept.  Rows tied on it are told apart by
    their other columns in order (NULL first), so the choice is the same on
    every run.  `min_by` combines map-side."""
    key = ["geohash7", "name", "city"]
    cols = [c for c in rows.columns if c not in key]
    order = F.struct(F.col(order_col), *[F.col(c) for c in rows.columns if c != order_col])
    agg = rows.groupBy(*key).agg(F.min_by(F.struct(*cols), order).alias("_r"))
    return agg.select(*[F.col(f"_r.{c}").alias(c) if c in cols else F.col(c) for c in rows.columns])


def load_gazetteer(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored gazetteer from raw rows: cleaned and deduplicated.
    Returns (gazetteer, reject counts by reason)."""
    rows, rejects = clean_gazetteer(raw)
    return dedupe_gazetteer(rows), rejects


def dedupe_report(raw: DataFrame) -> DataFrame:
    """Exact deduplication of raw rows with parseable coordinates and a
    non-empty name and city: the kept osm_id and how many rows were dropped
    per (geohash7, name, city).  Rows equal in every column count once."""
    t = type_gazetteer(raw.dropDuplicates()).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
        & F.col("name").isNotNull() & F.col("city").isNotNull())
    t = t.withColumn("geohash7", geohash("lat", "lon", 7))
    return (t.groupBy("geohash7", "name", "city")
            .agg(F.min("osm_id").alias("osm_id"), (F.count(F.lit(1)) - 1).alias("n_dropped")))


def dominant_city(gazetteer: DataFrame, cell: str = "geohash5") -> DataFrame:
    """The most frequent city text of each cell; ties go to the smallest
    text.  n_rows counts that city's rows, n_total the cell's."""
    counts = gazetteer.groupBy(cell, "city").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(cell).agg(
        F.min_by(F.struct("city", "n"), F.struct(-F.col("n"), F.col("city"))).alias("_b"),
        F.sum("n").alias("n_total"))
    return best.select(cell, F.col("_b.city").alias("city"), F.col("_b.n").alias("n_rows"), "n_total")


def word_counts(gazetteer: DataFrame) -> DataFrame:
    """How often each word occurs in the rows of a 7-character cell: geohash7, of_city
    (a word of the city, not of the name), word and n.  The counts of larger cells are sums
    of these, so the gazetteer is read once for cells of all sizes."""
    def marked(column: str, of_city: bool):
        return F.transform(_words(column), lambda w: F.struct(w.alias("word"), F.lit(of_city).alias("of_city")))

    words = gazetteer.select("geohash7", F.inline(F.concat(marked("name", False), marked("city", True))))
    return words.groupBy("geohash7", "of_city", "word").agg(F.count(F.lit(1)).alias("n"))


def _cell_words(counts: DataFrame, precision: int, fields) -> DataFrame:
    """The distinct words of each cell of `precision` characters, and how often they occur."""
    kept = counts.where(F.col("of_city").isin([f == "city" for f in fields]))
    return kept.groupBy(F.substring("geohash7", 1, precision).alias(f"geohash{precision}"), "word").agg(F.sum("n").alias("n"))


def cell_terms(counts: DataFrame, precision: int = 7, fields=("name", "city")) -> DataFrame:
    """All distinct words of each cell, sorted and joined by one space."""
    return _cell_words(counts, precision, fields).groupBy(f"geohash{precision}").agg(
        F.array_join(F.array_sort(F.collect_list("word")), " ").alias("terms"))


def top_cell_terms(counts: DataFrame, precision: int = 6, n: int = 4,
                   fields=("name", "city")) -> DataFrame:
    """The n most frequent words of each cell (occurrences counted), by
    count descending then word, joined by one space."""
    cell = f"geohash{precision}"
    w = Window.partitionBy(cell).orderBy(F.col("n").desc(), F.col("word"))
    top = _cell_words(counts, precision, fields).withColumn("r", F.row_number().over(w)).where(F.col("r") <= n)
    return top.groupBy(cell).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("r", "word"))), lambda s: s["word"]), " ").alias("terms"))


# Tiers of each locality variant: (cell precision, fields, how many words;
# None for all distinct words), finest first.
LOCALITY_VARIANTS = {
    "v2": ((7, ("name", "city"), None),),
    "v3": ((7, ("name", "city"), None), (5, ("city",), None)),
    "v4": ((7, ("name", "city"), None), (5, ("city",), 1)),
    "v5": ((7, ("name", "city"), 2), (5, ("city",), 1)),
    "v6": ((7, ("name", "city"), 4), (6, ("name", "city"), 4), (5, ("city",), 1)),
}


def locality_terms(probes: DataFrame, gazetteer: DataFrame, key, variant: str = "v6",
                   lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Describe each probe in words: the first tier whose cell has gazetteer
    rows gives `terms`, and `tier` is that cell's precision; both NULL when
    no tier has rows.  One left join per tier against that tier's per-cell
    table, which is far smaller than the probes.  All tiers are summed up from
    one table of word counts."""
    keys = [key] if isinstance(key, str) else list(key)
    tiers = LOCALITY_VARIANTS[variant]
    gh = geohash(lat, lon, 7)
    p = probes.select(*keys, *[F.substring(gh, 1, prec).alias(f"_c{prec}") for prec, _, _ in tiers])
    counts = word_counts(gazetteer).checkpoint()
    terms_cols, tier_cols = [], []
    for i, (prec, fields, n) in enumerate(tiers):
        table = cell_terms(counts, prec, fields) if n is None else top_cell_terms(counts, prec, n, fields)
        table = table.select(F.col(f"geohash{prec}").alias(f"_c{prec}"), F.col("terms").alias(f"_t{i}"))
        p = p.join(table, f"_c{prec}", "left")
        terms_cols.append(F.col(f"_t{i}"))
        tier_cols.append(F.when(F.col(f"_t{i}").isNotNull(), F.lit(prec)))
    out = p.select(*keys, F.coalesce(*terms_cols).alias("terms"),
                   F.coalesce(*tier_cols).cast("int").alias("tier"))
    return out
