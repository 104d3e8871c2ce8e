"""Language identification, tokenizers and token files, against the public
libraries, exact round trips and held-out accuracy.  All short texts are made up."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wayfarer.llm import pieces
from wayfarer.llm.batches import by_bytes
from wayfarer.llm.language_id import CrossParser, identify_language, sample_labelled_text
from wayfarer.llm.pieces import encode_pieces, model_path
from wayfarer.llm.queries import document_languages
from wayfarer.llm.token_files import (WordCachingEncoder, TokenFile, byte_bpe, pack, read_token_files, unpack,
                                      write_token_files)
from wayfarer.session import run_dir

ODD = [None, "", " ", "   a  b ", "a\n\n b", "\t", "▁x▁", "é日本語 👩‍👩‍👧", "x" * 3000, " " * 40, "<s> <|endoftext|> x",
       "12 34!! don't", "ab" * 200, "\x00\x07"]


def random_texts(letters: str, n: int) -> list[str]:
    pick = random.Random(3)
    return ["".join(pick.choice(letters) for _ in range(pick.randint(1, 50))) for _ in range(n)]


def odd_rows(spark, texts):
    """Repeated ids and columns with names that operators use themselves."""
    rows = [(i // 2, t, "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, key int, row string")


def test_batches_are_cut_by_rows_and_bytes():
    texts = ["x" * n for n in (3, 3, 3, 20, 0, 1, 50, 50)] + [None] * 9 + ["y"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    parts = [p.column(0).to_pylist() for p in by_bytes(batch, 0, 4, 10)]
    assert sum(parts, []) == texts
    assert all(len(p) <= 4 and sum(len(t or "") for t in p[:-1]) < 10 for p in parts)
    assert list(by_bytes(batch.slice(0, 0), 0, 4)) == []


def test_phrases_equal_greedy_parsing():
    parser = CrossParser({"x": ["the cat sat on the mat"]}, 1000)
    known = "the cat sat on the mat"

    def greedy(text):
        n = at = 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at:at + size + 1] in known:
                size += 1
            at, n = at + size, n + 1
        return n

    texts = ["the mat sat", "zebra", "tttt", "a", "on the cat on the mat"]
    assert parser.phrases([t.encode() for t in texts])[:, 0].tolist() == [greedy(t) for t in texts]


def test_language_of_held_out_documents(spark, root):
    folder = os.path.join(root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).where("held_out").join(labels, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_language_of_odd_rows(spark):
    docs = odd_rows(spark, ODD)
    labelled = spark.createDataFrame([("le chat est la", "fr"), ("the cat is there", "en"), (None, "en"), ("x", None)],
                                     "text string, lang string")
    found = identify_language(docs, sample_labelled_text(labelled)).collect()
    assert len(found) == len(ODD)
    assert sum(r.lang_pred == "und" for r in found) == sum(not any(map(str.isalpha, t or "")) for t in ODD)
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in identify_language(docs, {}).collect()} == {"und"}
    assert sample_labelled_text(labelled.limit(0)) == {}


def test_copies_do_not_crowd_out_a_language(spark):
    copies = spark.range(20000).select(F.lit("the same text again").alias("text"), F.lit("en").alias("lang"))
    others = spark.range(100).select(F.concat(F.lit("text number "), "id").alias("text"), F.lit("en").alias("lang"))
    assert len(sample_labelled_text(copies.union(others))["en"]) == 101
    # One of many is expected here, and one of each language is certain.
    few = others.select("text", F.explode(F.array(*[F.lit(f"l{i}") for i in range(30)])).alias("lang"))
    few = few.select(F.concat("text", F.lit(" "), "lang").alias("text"), "lang")
    found = sample_labelled_text(few, docs_per_language=1)
    assert len(found) == 30 and all(1 <= len(v) <= 2 for v in found.values())


def test_a_stray_label_wins_no_documents(spark, root):
    docs = spark.read.parquet(os.path.join(root, "sf0.01", "documents.parquet"))
    sample = sample_labelled_text(docs)
    before, after = (identify_language(docs, s).select("doc_id", "lang_pred").collect() for s in (sample, sample | {"xx": ["ok"]}))
    assert sorted(before) == sorted(after)


def test_pieces_equal_sentencepiece(spark):
    import sentencepiece

    texts = ODD + random_texts(" abcdeé.=-▁\n日", 3000) + random_texts(" ▁a=", 2000)
    model = sentencepiece.SentencePieceProcessor(model_file=model_path())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in encode_pieces(docs, model_path()).collect():
        ids = model.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert (r.ids, r.decoded) == (ids, model.decode(ids)), repr(texts[r.doc_id])


@pytest.mark.parametrize("queued", [2, 2000])
def test_pieces_of_text_without_spaces(monkeypatch, queued):
    """Words on both sides of the length from which pairs are queued."""
    import sentencepiece

    monkeypatch.setattr(pieces, "_LONG", queued)
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    pick = random.Random(6)
    texts = ["".join(pick.choices(letters, k=n)) for letters in ("abcdefghinorstu", "aaab", "ab日é-\n0", "thein")
             for n in (1, 2, 3, 50, 1998, 1999, 2000, 2001, 6000)]
    texts += ["".join(pick.choices("etaoinshrdlu", k=300_000))]
    assert [x.tolist() for x in pieces.PieceCodec(model_path()).encode(texts)] == library.encode(texts, add_bos=True, add_eos=True)


@pytest.mark.parametrize("high", [1, 2, 50_000, 2 ** 32 - 1])
def test_packed_blocks_round_trip(high):
    for n in (0, 1, 1024, 3000):
        values = np.random.default_rng(n).integers(0, high, n, np.uint64).astype(np.uint32)
        values[::97] = high  # outliers
        data, index = pack(values, 5)
        assert (unpack(data, index, 5)[:n] == values).all()


def test_cached_words_equal_tokenizer():
    from tokenizers import Tokenizer

    path = model_path(name="byte_bpe_50k.json")
    texts = [t or "" for t in ODD] + random_texts(" abAB1'\n\t.é\xa0　", 3000)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in WordCachingEncoder(path)(texts)] == [x.ids for x in expected]


def test_token_files_return_what_was_written(spark):
    encode = byte_bpe(path := model_path(name="byte_bpe_50k.json"))
    texts = [t or "" for t in ODD]
    files = write_token_files(odd_rows(spark, ODD), run_dir(spark, "tokens"), encode)
    found = sorted(read_token_files(files).collect())
    ids = [np.append(x, 0).astype("<u4") for x in WordCachingEncoder(path)(texts)]
    assert sorted((r.doc_id, r.ids_crc32) for r in found) == sorted(
        (i // 2, zlib.crc32(x.tobytes())) for i, x in enumerate(ids))
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    with TokenFile(files.first().path) as f:
        assert (f.tokens(3, 9) == f.tokens(0, f.n_tokens)[3:9]).all()
    assert read_token_files(write_token_files(odd_rows(spark, ODD).limit(0), run_dir(spark, "none"), encode)).count() == 0


def test_cached_words_equal_the_tokenizer_on_random_texts():
    """Words that share pieces, all kinds of white space, and characters of many scripts."""
    from tokenizers import Tokenizer

    pick = random.Random(11)
    letters = "ab é,.'s!?1½٣ß  \u0085\x1c\t\n日ก́ _-" + "".join(chr(pick.randint(32, 0xD7FF)) for _ in range(60))
    texts = random_texts(letters, 3000) + random_texts("word, 'll don't", 500)
    encode = WordCachingEncoder(path := model_path(name="byte_bpe_50k.json"))
    encode.CACHED_WORDS = encode.CACHED_PIECES = 1000  # forgotten again and again
    got = [ids.tolist() for at in range(0, len(texts), 100) for ids in encode(texts[at:at + 100])]
    assert got == [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
