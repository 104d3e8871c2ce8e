"""Session settings and shared storage locations.

Jobs that write intermediate or final tables put them under the shared
folder the cluster names in `spark.checkpoint.dir`, never under a local
temporary folder: executors can be lost at any time and the files must
outlive them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, and Arrow for the few pandas hand-offs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def build_session(app_name: str = "wayfarer", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder from `spark.checkpoint.dir`; an error when unset."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that store tables need a shared folder")
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{checkpoint_dir(spark)}/wayfarer/{name}-{uuid.uuid4().hex[:12]}"


def backlog_share(spark: SparkSession, source_dir: str, batches: int = 16) -> int:
    """How many files of a folder a stream takes at once to work off the whole folder in about
    `batches` batches.

    Each batch has fixed costs, such as saving its state and reading the tables that it meets.
    With one file a batch, a long backlog would pay them once for each file."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    n_files = len(folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder))
    return max(1, -(-n_files // batches))


def size_at_most(df, max_rows: int) -> bool:
    """True when `df` has at most `max_rows` rows.

    Reads no more than max_rows + 1 rows, so it is cheap even on a big
    table; used to decide whether a side is small enough to broadcast.
    """
    return df.limit(max_rows + 1).count() <= max_rows
