"""Corpus jobs over a folder of Parquet tables: each reads its tables whole,
applies one operator and returns a row for each document."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.alignment import align_tokenizers
from wayfarer.llm.decontaminate import find_leaks
from wayfarer.llm.kd_shards import category, magnitude, shard_documents
from wayfarer.llm.language_id import identify_language, sample_labelled_text
from wayfarer.llm.pieces import digest_pieces, model_path
from wayfarer.llm.repeats import remove_repeated_bytes, remove_repeated_words
from wayfarer.llm.secret_scan import SURE, find_secrets, spell_spans
from wayfarer.llm.simhash import near_duplicates
from wayfarer.llm.token_files import byte_bpe, read_token_files, write_token_files
from wayfarer.llm.warc import payload_chunks, read_archives, write_archives
from wayfarer.session import run_dir

# DuckDB SQL that returns the same rows as `archived_pages`.
ARCHIVED_PAGES_SQL = resources.files(__package__).joinpath("archived_pages.sql").read_text(encoding="utf-8")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language.  A third of the documents, chosen by
    the checksum of their id, is held out of the labelled text."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    sample = sample_labelled_text(docs.where(~held_out))
    found = identify_language(docs, sample)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with a SentencePiece model and decode it again;
    the digests let two runs or two encoders be compared."""
    return digest_pieces(_documents(spark, folder), model_path())


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize the corpus into token files and list what they hold, as read
    back from the files."""
    encode = byte_bpe(model_path(name="byte_bpe_50k.json"))
    return read_token_files(write_token_files(_documents(spark, folder), run_dir(spark, "tokens"), encode))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and place the secrets in each document.  The digest covers the
    kinds that are reported by their form alone."""
    found = find_secrets(_documents(spark, folder))
    sure = F.filter("secrets", lambda s: s["kind"].isin(*SURE))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, SURE), F.sha2(spell_spans(sure), 256).alias("base_sha256"),
                        spell_spans(F.col("secrets")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near copies: each document's fingerprint, and the smallest id of
    its group."""
    found = near_duplicates(_documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the benchmark items that each document contains."""
    return find_leaks(_documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the documents into 40 shards of near-equal bytes, each of similar
    length, language and source."""
    axes = {"length": magnitude(F.length("text")), "lang": category("lang"), "source": category("source")}
    dealt = shard_documents(_documents(spark, folder), 40, axes)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def earlier_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 words that an earlier document has."""
    return remove_repeated_words(_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove strings of 400 bytes that occur more than once in the corpus."""
    return remove_repeated_bytes(_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages and list what the archives hold, as read back from them."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    chunks = read_archives(write_archives(payload_chunks(pages), run_dir(spark, "archives")))
    return chunks.where("is_last").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of a byte-level and a SentencePiece tokenizer in each document."""
    return align_tokenizers(_documents(spark, folder), model_path(name="byte_bpe_50k.json"), model_path())
