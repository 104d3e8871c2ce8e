"""How the tokens of two tokenizers line up in a corpus.

Both tokenizers cut the same bytes.  Where both end a token, the text falls into
groups; a link is a pair of tokens, one of each tokenizer, whose bytes overlap.  The
strength of a pair of ids is the number of links that hold it in the whole corpus.

Each distinct text is encoded and aligned once, and its links count for every copy.
Texts are aligned in packs.  A pack keeps its pairs of ids once, so it asks for each
strength once, however many of its texts and links have the pair.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from wayfarer.session import run_dir

PACK_BYTES = 2 << 20
PACK_TEXTS = 1 << 16

# How a byte-level BPE tokenizer splits text before it merges.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_TEXT = "digest string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
_PACK = (f"pack string, texts array<struct<{_TEXT}>>, pairs array<bigint>, weights array<bigint>, "
         "runs binary, members binary, times binary")


def _byte_of_character() -> dict[str, int]:
    """Byte-level tokenizers write visible Latin-1 bytes as themselves, and the
    others, in order, as the characters from U+0100."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """A byte-level BPE tokenizer.  Its ids are in the order of its merges."""

    def __init__(self, tokenizer_file: str):
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as f:
            data = json.load(f)
        special = {t["content"] for t in data["added_tokens"]}
        byte = _byte_of_character()
        ranks = {bytes(byte[c] for c in token): i for token, i in data["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """A SentencePiece tokenizer, which puts a space before each text itself."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        self.bytes = [bytes([int(self.model.id_to_piece(i)[1:-1], 16)]) if self.model.is_byte(i)
                      else self.model.id_to_piece(i).replace("▁", " ").encode() for i in range(len(self.model))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


class Aligner:
    def __init__(self, first: str, second: str):
        self.a, self.b = ByteTokens(first), PieceTokens(second)
        self.sizes = [np.array([len(x) for x in t.bytes], np.int64) for t in (self.a, self.b)]
        # How each id is spelt inside a group and at the end of its side of it.
        self.spelt = [b"%d%b" % (i, end) for t, ends in ((self.a, (b",", b"|")), (self.b, (b",", b";")))
                      for end in ends for i in range(len(t.bytes))]

    def _ids(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each text; none where the second tokenizer changes the text."""
        first, second, known = self.a.encode(texts), self.b.encode(texts), self.b.bytes.__getitem__
        for i, (text, ids) in enumerate(zip(texts, second)):
            if not text or b"".join(map(known, ids)) != b" " + text.encode():
                first[i] = second[i] = []
        return first, second

    def pack(self, digests: list[str], texts: list[str], copies: np.ndarray) -> dict:
        """Align texts; returns a row of the table of packs."""
        ids = self._ids(texts)
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in ids)
        a, b = (np.fromiter((i for x in side for i in x), np.int64, n.sum()) for side, n in zip(ids, (n_a, n_b)))
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        # Both sides have the same bytes, so a text ends at one place for both.
        mark = np.zeros((ends_a[-1] if len(a) else 0) + 1, np.uint8)
        mark[ends_a] = 1
        mark[ends_b] |= 2
        at = np.flatnonzero(mark)  # a link ends wherever a token ends
        in_a, in_b, closes = mark[at] & 1 == 1, mark[at] & 2 == 2, mark[at] == 3
        link_a, link_b = a[np.cumsum(in_a) - in_a], b[np.cumsum(in_b) - in_b]

        last_a = np.concatenate([[0], np.cumsum(n_a)])
        text_end = np.concatenate([[0], np.searchsorted(at, np.concatenate([[0], ends_a])[last_a[1:]], "right")])
        groups = np.concatenate([[0], np.cumsum(closes)])
        n_links, n_groups = np.diff(text_end), np.diff(groups[text_end])
        return {"pack": digests[0],
                "texts": [dict(zip(("digest", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"), row)) for row in zip(
                    digests, n_a.tolist(), n_b.tolist(), n_groups.tolist(), n_links.tolist(),
                    self._spell(a, b, n_a + n_b, in_a, in_b, closes, groups[:-1]))],
                **self._links(link_a * len(self.b.bytes) + link_b, np.repeat(np.arange(len(texts)), n_links), copies)}

    def _spell(self, a, b, n, in_a, in_b, closes, group) -> Iterator[str]:
        """The digest of each text's groups, written as ids: `a1,a2|b1;a3|b2,b3`."""
        before_a = np.concatenate([[0], np.cumsum(in_a)[closes]])
        before_b = np.concatenate([[0], np.cumsum(in_b)[closes]])
        size_a, size_b = len(self.a.bytes), len(self.b.bytes)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[group[in_a]]] = a + size_a * closes[in_a]
        order[np.arange(len(b)) + before_a[group[in_b] + 1]] = 2 * size_a + b + size_b * closes[in_b]
        at = 0
        for size in n.tolist():
            words = b"".join(map(self.spelt.__getitem__, order[at:at + size].tolist()))
            yield sha256(words[:-1]).hexdigest() if size else ""
            at += size

    @staticmethod
    def _links(pair: np.ndarray, text: np.ndarray, copies: np.ndarray) -> dict:
        """Distinct pairs with their numbers of links in all copies, and for each
        pair the texts that have it and how often."""
        key = pair * PACK_TEXTS + text
        key.sort()
        first = _starts(key)
        times = np.diff(np.append(first, len(key)))
        member, pair = key[first] % PACK_TEXTS, key[first] // PACK_TEXTS
        start = _starts(pair)
        weights = np.add.reduceat(times * copies[member], start) if len(start) else start
        return {"pairs": pair[start], "weights": weights, "runs": np.diff(np.append(start, len(pair))).astype("<u4").tobytes(),
                "members": member.astype("<u2").tobytes(), "times": times.astype("<u4").tobytes()}


@lru_cache(maxsize=1)
def _aligner(first: str, second: str) -> Aligner:
    return Aligner(first, second)


def _packs(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Cut rows of the given sizes into packs."""
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and (held + size > PACK_BYTES or i - start == PACK_TEXTS):
            yield start, i
            start, held = i, 0
        held += size
    if sizes:
        yield start, len(sizes)


def _sum_by(member: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Exact sums of whole numbers for each member; the halves of the numbers
    are summed apart, as sums of doubles are exact up to 53 bits."""
    low = np.bincount(member, values & 0xFFFFFF, n).astype(np.int64)
    return low + (np.bincount(member, values >> 24, n).astype(np.int64) << 24)


def align_tokenizers(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer (`first`, a JSON file) with those
    of a SentencePiece model (`second`) in every whole text.

    The first one encodes the text with a space before it, as the second does by
    itself.  Returns for each row id_col, the tokens n_a and n_b, n_groups and n_links;
    n_best, the links whose pair is the strongest of its second id in the corpus, ties
    included; count_sum, the strengths of all links; and groups_sha256, the digest of the
    groups as `a1,a2|b1;a3|b2,b3`.  Texts that are null or empty, or that the second
    tokenizer changes, have no tokens: zeros and an empty digest.  Rows that repeat an id
    or a text are all returned.  Both files have to be at the same path on every worker.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    distinct = docs.groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("copies")).select(
        F.sha2("text", 256).alias("digest"), "text", "copies")

    pack_schema = to_arrow_schema(_parse_datatype_string(_PACK))

    def align(batches):
        for batch in batches:
            digests, texts, copies = batch.columns
            for start, stop in _packs(pc.binary_length(texts).to_pylist()):
                cut = slice(start, stop)
                row = _aligner(first, second).pack(digests[cut].to_pylist(), texts[cut].to_pylist(), copies[cut].to_numpy())
                yield pa.RecordBatch.from_pydict({k: [v] for k, v in row.items()}, pack_schema)

    path = run_dir(spark, "aligned")
    distinct.mapInArrow(align, _PACK).write.parquet(path)
    packs = spark.read.parquet(path)

    strength = packs.select(F.inline(F.arrays_zip("pairs", "weights"))).groupBy("pairs").agg(F.sum("weights").alias("count"))
    of_second = Window.partitionBy(F.col("pairs") % F.lit(len(_aligner(first, second).b.bytes)))
    # One number for each pair: its strength, negative if another pair of the second id is stronger.
    strength = strength.withColumn("best", F.max("count").over(of_second)).select(
        F.col("pairs").alias("pair"), F.when(F.col("count") == F.col("best"), F.col("count")).otherwise(-F.col("count")).alias("count"))
    asked = packs.select("pack", F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(strength, "pair").groupBy("pack").agg(
        F.collect_list("place").alias("places"), F.collect_list("count").alias("counts"))

    def measure(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                texts, runs, members, times, places, counts = (c[i] for c in batch.columns)
                n, texts = len(texts), texts.values.flatten() if texts.values is not None else []
                member = np.frombuffer(members.as_py(), "<u2").astype(np.int64)
                times = np.frombuffer(times.as_py(), "<u4").astype(np.int64)
                found = np.zeros(len(places) if places.is_valid else 0, np.int64)
                if len(found):
                    found[places.values.to_numpy()] = counts.values.to_numpy()
                count = np.repeat(found, np.frombuffer(runs.as_py(), "<u4"))
                best = _sum_by(member, times * (count > 0), n)
                total = _sum_by(member, times * np.abs(count), n)
                yield pa.RecordBatch.from_arrays([*texts, pa.array(best), pa.array(total)], names)

    columns = f"{_TEXT}, n_best bigint, count_sum bigint"
    names = [c.split()[0] for c in columns.split(", ")]
    measured = packs.drop("pairs", "weights").join(answers, "pack", "left").select(
        "texts", "runs", "members", "times", "places", "counts").mapInArrow(measure, columns)
    return docs.select(F.col(id_col), F.sha2(text, 256).alias("digest")).join(measured, "digest").select(
        id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
