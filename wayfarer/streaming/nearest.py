"""Answering the exact nearest search for visitor positions as they arrive.

Positions land as files in a folder.  Each micro-batch drops repeats within
itself and is answered with one batch nearest search against the places,
which are read and stored for searching once, when the stream starts.  Ranking
windows are not allowed on a stream, so the search runs inside `foreachBatch`; each batch's answers are written under its batch
id and a retry replaces them.  The stream keeps no state of its own, so
nothing grows with the number of positions seen: a repeat arriving in a
later batch, however late, is answered again with the same rows (the places
table is fixed), and the reader keeps the earliest batch's answer per
position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import proximity as px
from ..session import backlog_share

POSITION_SCHEMA = ("position_id bigint, session_id bigint, ts timestamp, lat double, lon double, "
                   "amenity string, accuracy_m double")


def _answer(cands: DataFrame, sink: str, k: int, radius_m: float):
    def answer(batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import functions as F
        positions = batch.dropDuplicates(["position_id"])
        out = px.nearest_wanted(cands, positions, k, radius_m).withColumn("batch_id", F.lit(batch_id))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(sink))
    return answer


def start_nearest(spark: SparkSession, positions_dir: str, places: DataFrame, sink: str,
                  checkpoint: str, files_per_batch: int = 1, k: int = 10,
                  radius_m: float = 5000.0, available_now: bool = True):
    stream = (spark.readStream.schema(POSITION_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(positions_dir))
    writer = (stream.writeStream.foreachBatch(_answer(px.wanted_places(places), sink, k, radius_m))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_answers(spark: SparkSession, sink: str) -> DataFrame:
    """The answers so far, one set per position: a position answered in
    several batches (a very late repeat) has identical rows in each, and the
    earliest batch's are kept."""
    from pyspark.sql import functions as F
    answers = spark.read.parquet(sink)
    first = answers.groupBy("position_id").agg(F.min("batch_id").alias("batch_id"))
    return answers.join(first, ["position_id", "batch_id"], "left_semi").drop("batch_id")


def nearest_stream(spark: SparkSession, positions_dir: str, places: DataFrame, sink: str,
                   checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over everything in `positions_dir`; return the answers."""
    q = start_nearest(spark, positions_dir, places, sink, checkpoint, files_per_batch or backlog_share(spark, positions_dir))
    q.awaitTermination()
    return read_answers(spark, sink)
