"""Reading the raw input tables and storing the keyed tables.

Raw inputs are Parquet tables named after what they hold (`osm_nodes`,
`place_lines`, `gazetteer_rows`, `review_pages`, `visitor_positions`,
`routes`, `visit_sites`) inside one folder.  Stored tables are Parquet laid
out for the searches that read them: places partitioned by their
2-character cell and sorted by key, the gazetteer sorted by its finest
cell, documents and token postings sorted by their keys.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..operators.places import latest_per_key

PLACES_SCHEMA = (
    "geohash2 string, geohash4 string, amenity string, id bigint, date_time timestamp, "
    "uid string, name string, lat double, lon double, key_value array<string>, "
    "search_hints string, rating double, rating_ts timestamp_ntz")

PLACE_KEY = ["geohash4", "amenity", "id"]


# Raw tables whose rows carry heavy per-row work (text parsing, geometry).
SPREAD_TABLES = ("osm_nodes", "place_lines", "gazetteer_rows", "review_pages", "visitor_positions",
                 "routes")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw input table from a folder of Parquet tables.

    A large input arrives in many file splits and is left as it is.  An
    input stored as a few unsplittable row groups arrives in fewer splits
    than the cluster has cores; such a scan is spread round-robin over the
    default parallelism, so the per-row parsing that follows runs on every
    core instead of one.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if name in SPREAD_TABLES:
        df = spread(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin `df` over the default parallelism when it has fewer
    partitions than that; otherwise return it unchanged.  A session without
    access to partition counts (Spark Connect) leaves the scan as it is."""
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        n = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(target) if n < target else df


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _write_sorted_by_range(df: DataFrame, sort_cols, path: str, mode: str,
                           partition_by=None, target_rows: int = 2_000_000) -> None:
    """Range-partition on the sort key, sort within tasks, write Parquet.

    Range partitioning gives each task one contiguous key range, so files
    are balanced even when a cell is dense, and each task writes into few
    partition folders.
    """
    spark = df.sparkSession
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    out = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    w = out.write.mode(mode).option("maxRecordsPerFile", target_rows)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def append_new_places(places: DataFrame, path: str) -> None:
    """Append the places whose key is not stored yet; stored rows win.

    The table is partitioned by geohash2 and sorted by (geohash4, amenity,
    id).  Running it again with the same rows adds nothing.  Plain Parquet
    has no transactions, so one writer at a time is assumed.
    """
    spark = places.sparkSession
    rows = places.withColumn("geohash2", F.substring("geohash4", 1, 2))
    stored = read_if_exists(spark, path, PLACES_SCHEMA)
    if stored is not None:
        rows = rows.join(stored.select(*PLACE_KEY), PLACE_KEY, "left_anti")
    cols = [c.split()[0] for c in PLACES_SCHEMA.split(", ")]
    _write_sorted_by_range(rows.select(*cols), PLACE_KEY, path, "append", partition_by="geohash2")


def write_places_version(rows: DataFrame, path: str, version: int, merge: bool = False) -> None:
    """Add rows to a table of places in which the latest edit of a key wins.

    `rows` has one row per key, with the number of its line (line_id) to settle equal edit
    times.  They are stored as one version, beside the earlier ones, so the cost follows the
    new rows and not the table.  Running a version again gives the same table.  With `merge`,
    all versions so far are merged into one, sorted by key, from which readers then start.
    Earlier files stay.  One writer at a time is assumed.
    """
    spark = rows.sparkSession
    (rows.withColumn("v", F.lit(version)).sortWithinPartitions(*PLACE_KEY)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("v").parquet(f"{path}/versions"))
    if merge:
        merged = f"{path}/merged/{version}-{uuid.uuid4().hex[:8]}"
        write_sorted(read_places_versions(spark, path), merged, PLACE_KEY)
        # Readers learn of the merged files only when they are complete.
        spark.createDataFrame([(version, merged)], "version bigint, path string").coalesce(1).write.mode("append").parquet(f"{path}/merges")


def read_places_versions(spark: SparkSession, path: str) -> DataFrame:
    """The places that `write_places_version` stored: the latest edit of each key."""
    schema = f"{PLACES_SCHEMA.removeprefix('geohash2 string, ')}, line_id bigint"
    rows = spark.read.schema(f"{schema}, v bigint").parquet(f"{path}/versions")
    merges = read_if_exists(spark, f"{path}/merges")
    if merges is not None:
        last, merged = merges.agg(F.max("version"), F.max_by("path", "version")).first()
        rows = rows.where(F.col("v") > last).drop("v").unionByName(spark.read.schema(schema).parquet(merged))
    return latest_per_key(rows.drop("v"))


def read_places(spark: SparkSession, path: str) -> DataFrame:
    """The stored places table; geohash2 stays text."""
    return spark.read.schema(PLACES_SCHEMA).parquet(path)


def write_sorted(df: DataFrame, path: str, sort_cols, mode: str = "errorifexists") -> None:
    """Write `df` range-partitioned and sorted by `sort_cols`.  By default
    the path must not exist yet; nothing already stored is removed."""
    _write_sorted_by_range(df, list(sort_cols), path, mode)


def replace_table(df: DataFrame, path: str) -> str:
    """Make `df` the whole content of the table at `path` without removing
    anything: it is written as a new version folder `v=<time>-<id>` and
    readers (`read_current`) see only the newest version.  Returns the
    version name."""
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/v={version}")
    return version


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table written by `replace_table`.  Finding
    it is one aggregate over the version folder names (partition values);
    the read itself is pruned to that one folder."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("v")).first()[0]
    return versions.where(F.col("v") == F.lit(newest)).drop("v")
