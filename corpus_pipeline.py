"""Prepare a document corpus for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
their columns.  `run` writes every stage's result to the shared folder and reads it
back, so a stage never repeats the work before it and a lost executor costs one
stage at most.  The last stage returns the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.decontaminate import find_leaks
from wayfarer.llm.language_id import UNDETERMINED, has_letter, identify_language, sample_labelled_text
from wayfarer.llm.pieces import encode_pieces, model_path
from wayfarer.llm.secret_scan import mask_secrets
from wayfarer.llm.simhash import near_duplicates
from wayfarer.session import run_dir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not listed.  The list is stored first, so that
    Spark knows its size and broadcasts it only if it is small."""
    path = run_dir(docs.sparkSession, "dropped")
    ids.distinct().write.parquet(path)
    return docs.join(docs.sparkSession.read.parquet(path), "doc_id", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language, which are those without a letter.
    If no document is labelled, no language can be told from another, and all
    that have a letter stay."""
    sample = sample_labelled_text(docs)
    if not sample:
        return docs.where(has_letter(F.col("text")))
    found = identify_language(docs, sample)
    return _without(docs, found.where(F.col("lang_pred") == UNDETERMINED).select("doc_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id."""
    groups = near_duplicates(docs)
    return _without(docs, groups.where("component_id <> doc_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return _without(docs, find_leaks(docs, items).select("doc_id"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts; all documents stay."""
    return mask_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, and the text they decode to."""
    return encode_pieces(docs, model_path())


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in `data_dir`."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    base = run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
