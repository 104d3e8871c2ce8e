"""Passing on what each arriving place line changes in the places table.

Other systems follow the table from these changes instead of reading it again.  The stream
keeps, for each key (geohash4, amenity, id), the edit time, line number and a digest of its
current row.  A line changes the table if its key is new, or if it beats the key's row, by
edit time and then line number, and differs from it.  Lines of a key are judged one by one in
the order of their numbers, so the changes do not depend on how lines are grouped into batches.

Each batch's changes are written under its batch id, which a retry replaces, and the state
is saved with the batch, so a restart neither loses nor repeats a change.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..operators import places as pl
from ..session import backlog_share
from .ingest import LINE_SCHEMA

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGE_SCHEMA = f"{LINE_SCHEMA}, change string"


class CurrentRow(StatefulProcessor):
    """Finds the lines of one key that change its row."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.row = handle.getValueState("row", "edited bigint, line_id bigint, digest bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        lines = pd.concat(rows).sort_values("line_id")
        current = self.row.get() if self.row.exists() else None
        known, changes = current, []
        for row in zip(*(lines[c].tolist() for c in ("edited", "line_id", "digest"))):
            wins = current is None or row[:2] > tuple(current[:2])
            changes.append(None if not wins or current and row[2] == current[2] else "changed" if current else "added")
            if wins:
                current = row
        if current != known:
            self.row.update(current)
        lines["change"] = changes
        yield lines.loc[lines["change"].notna(), ["line_id", "source_file", "line", "change"]]

    def close(self) -> None:
        pass


def changing_lines(lines: DataFrame) -> DataFrame:
    """The lines of a stream that change the places table, with `change`: 'added' or 'changed'."""
    rows = pl.judge_place_lines(lines).where("reason IS NULL").select(
        *pl.PLACE_KEY, "line_id", "source_file", "line", F.unix_micros("date_time").alias("edited"),
        F.xxhash64(*pl.PLACE_COLUMNS).alias("digest"))
    return rows.groupBy(*pl.PLACE_KEY).transformWithStateInPandas(CurrentRow(), CHANGE_SCHEMA, "Append", "None")


def _write(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        changes = batch.persist()
        rows, _ = pl.clean_place_lines(changes)
        (rows.drop("source_file").join(changes.select("line_id", "change"), "line_id").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(sink))
        changes.unpersist()
    return write


def start_changes(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                  files_per_batch: int = 1, available_now: bool = True):
    """Start the stream from `source_dir` (Parquet files of lines) into `sink`.  Returns the
    StreamingQuery.  Its state lies in RocksDB, whatever the session uses elsewhere."""
    stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = changing_lines(stream).writeStream.foreachBatch(_write(sink)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_changes(spark: SparkSession, sink: str) -> DataFrame:
    """All changes so far: line_id, change, and the key's new row."""
    return spark.read.parquet(sink).select("line_id", "change", *pl.PLACE_COLUMNS)


def place_changes_stream(spark: SparkSession, source_dir: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over everything in `source_dir` and return the changes."""
    start_changes(spark, source_dir, sink, checkpoint, files_per_batch or backlog_share(spark, source_dir)).awaitTermination()
    return read_changes(spark, sink)
