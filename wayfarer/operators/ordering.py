"""Ranks over a whole table without funnelling it through one task.

`Window.orderBy(...)` without a partition moves every row into a single
task.  `global_rank` instead range-partitions on the order key, sorts inside
each task, stores that sorted layout once (checkpoint to the shared
checkpoint folder, so the partition contents are fixed), counts the rows of
each partition and adds the preceding partitions' counts to each row's
position inside its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order, rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..n in `order` (a list of columns or names)."""
    spark = df.sparkSession
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sorted_df = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    fixed = tagged.checkpoint(eager=True)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    out = fixed.join(F.broadcast(offsets), "_pid")
    return out.withColumn(rank_col, (F.col("_off") + local + 1).cast("int")).drop("_pid", "_mid", "_off")


def busiest(df: DataFrame, key: str) -> DataFrame:
    """One row: the `key` value held by most rows (ties: the smallest)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col(key)).limit(1).select(key)


def busiest_value(df: DataFrame, key: str):
    """The `key` value held by most rows (ties: the smallest), or None.

    The counting is a distributed aggregate with a per-task top-1; only the
    single winning value reaches the driver, where it becomes a literal
    parameter of the next plan (a filter the scan can use, not a join).
    """
    row = busiest(df, key).first()
    return None if row is None else row[0]
