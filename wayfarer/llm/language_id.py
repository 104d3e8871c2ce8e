"""Language identification by cross-parsing entropy.

Labelled text of each language becomes a suffix automaton, which recognises
every substring of that text.  A document is parsed against each automaton
into the longest phrases it knows; a language whose text resembles the
document needs few phrases.  Phrases times the bits needed to point into the
labelled text, 8 at least, per byte, estimate the cross entropy, and the language
with the lowest estimate wins.

Only the labelled sample reaches the driver and the workers.  Its size is set
by `docs_per_language` and `bytes_per_language`, whatever the corpus size.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.batches import by_bytes

UNDETERMINED = "und"
_PIECE = 512  # bytes parsed in step; each piece starts a new phrase


def has_letter(text: Column) -> Column:
    """Whether a text has a letter; a null text has none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def sample_labelled_text(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         docs_per_language: int = 300, chars_per_doc: int = 400) -> dict[str, list[str]]:
    """A bounded sample of labelled text: the first `chars_per_doc` characters
    of about `docs_per_language` texts of each language, and of one at least.
    They are picked by their hash, and copies count once.  Rows without a
    language, or without a letter in those characters, are not used."""
    rows = labelled.select(F.substring(text_col, 1, chars_per_doc).alias("text"), F.col(lang_col).alias("lang")).where(
        has_letter(F.col("text")) & (F.col("lang") != ""))
    unit = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    sizes = rows.select("lang", unit.alias("unit")).distinct().groupBy("lang").agg(
        F.count("*").alias("n"), F.min("unit").alias("first")).collect()
    if not sizes:
        return {}
    # The text with the smallest hash is always picked.
    bound = F.coalesce(*[F.when(F.col("lang") == r["lang"], F.lit(max(r["first"], int((1 << 30) * docs_per_language / r["n"]))))
                         for r in sorted(sizes)])
    order = Window.partitionBy("lang").orderBy(unit, "text")
    picked = (rows.where(unit <= bound).distinct().withColumn("nth", F.row_number().over(order))
              .where(F.col("nth") <= 2 * docs_per_language).orderBy("lang", F.xxhash64("text"), "text"))
    sample: dict[str, list[str]] = {}
    for r in picked.collect():
        sample.setdefault(r["lang"], []).append(r["text"])
    return dict(sorted(sample.items()))


def suffix_automaton(symbols: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts exactly the
    substrings of `symbols`; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[p] + 1 != length[q]:
                clone = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                link[q] = clone
                q = clone
            link[new] = q
        last = new
    return moves


def _byte_table() -> np.ndarray:
    """Bytes with A-Z lower-cased and every other ASCII non-letter a space."""
    t = np.arange(256, dtype=np.uint8)
    ascii_letter = [chr(b).isalpha() for b in range(128)]
    for b in range(128):
        t[b] = ord(chr(b).lower()) if ascii_letter[b] else 32
    return t


class CrossParser:
    """Counts the phrases of texts against each language's labelled text."""

    def __init__(self, sample: dict[str, list[str]], bytes_per_language: int):
        fold = _byte_table()
        texts = {k: fold[np.frombuffer(" ".join(v).encode()[:bytes_per_language], np.uint8)].tobytes()
                 for k, v in sample.items()}
        texts = {k: t for k, t in texts.items() if t}
        self.languages = list(texts)
        # A phrase may be one byte that the labelled text does not hold, which takes 8 bits to spell out.
        self.bits = np.maximum(8, np.log2([len(t) + 1 for t in texts.values()]))
        used = sorted(set(b"".join(texts.values())))
        # Class 0: bytes in no labelled text.  Last class: padding.
        symbol = np.zeros(256, np.uint8)
        symbol[used] = np.arange(1, len(used) + 1)
        self.classes = symbol[fold]
        self.width, self.pad = len(used) + 2, len(used) + 1
        tables, self.roots, at = [], [], 0
        for t in texts.values():
            moves = suffix_automaton(symbol[np.frombuffer(t, np.uint8)].tobytes())
            start = np.zeros(self.width, np.int64)
            for c, to in moves[0].items():
                start[c] = to
            to_state = np.tile(start, (len(moves), 1))
            new_phrase = np.ones((len(moves), self.width), np.int64)
            s, c, to = (np.array(x) for x in zip(*((s, c, to) for s, m in enumerate(moves) if s
                                                   for c, to in m.items())) or ((), (), ()))
            to_state[s, c], new_phrase[s, c] = to, 0
            to_state[:, self.pad], new_phrase[:, self.pad] = np.arange(len(moves)), 0
            tables.append((((to_state + at) * self.width) << 1 | new_phrase).astype(np.int32))
            self.roots.append(at * self.width)
            at += len(moves)
        self.table = np.concatenate(tables).ravel()

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Phrases needed, a row for each text and a column for each language."""
        sizes = np.array([len(t) for t in texts], np.int64)
        pieces = -(-sizes // _PIECE)
        n = int(pieces.sum())
        out = np.zeros((len(texts), len(self.languages)), np.int64)
        if n == 0:
            return out
        grid = np.full(n * _PIECE, self.pad, np.uint8)
        first = np.cumsum(pieces) - pieces
        for t, at in zip(texts, (first * _PIECE).tolist()):
            grid[at:at + len(t)] = self.classes[np.frombuffer(t, np.uint8)]
        steps = np.ascontiguousarray(grid.reshape(n, _PIECE).T)
        state = np.repeat(np.array(self.roots, np.int32)[:, None], n, axis=1)
        count = np.zeros(state.shape, np.int32)
        for symbols in steps:
            state += symbols
            move = self.table.take(state)
            count += move & 1
            state = move >> 1
        filled = pieces > 0
        out[filled] = np.add.reduceat(count, first[filled], axis=1).T
        return out


@lru_cache(maxsize=2)
def _parser(sample: tuple, bytes_per_language: int) -> CrossParser:
    return CrossParser({k: list(v) for k, v in sample}, bytes_per_language)


def identify_language(docs: DataFrame, sample: dict[str, list[str]], id_col: str = "doc_id",
                      text_col: str = "text", bytes_per_language: int = 40_000) -> DataFrame:
    """The language of every whole text.

    Returns id_col, lang_pred and score for each row of `docs`, repeated ids
    included.  `score` is the share of phrases the winner saves against the
    runner-up: 0 for a tie (the alphabetically first language wins), 1 when
    nothing else is known.  A text that is null or has no letter, and every
    text when the sample is empty, gets `und` with score 0.
    """
    frozen = tuple((k, tuple(v)) for k, v in sorted(sample.items()))
    rows = docs.select(F.col(id_col).alias("id"), F.when(has_letter(F.col(text_col)), F.col(text_col)).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def predict(batches):
        parser = _parser(frozen, bytes_per_language) if frozen else None
        for batch in batches:
            for part in by_bytes(batch, 1, 2000):
                texts = [(t or "").encode() for t in part.column(1).to_pylist()]
                langs, score = _decide(parser, texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(langs, pa.string()), pa.array(score, pa.float64())],
                    ["id", "lang_pred", "score"])

    out = rows.mapInArrow(predict, f"id {id_type}, lang_pred string, score double")
    return out.withColumnRenamed("id", id_col)


def _decide(parser: CrossParser | None, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
    known = np.array([len(t) > 0 for t in texts], bool)
    if parser is None or not parser.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    cost = parser.phrases(texts) * parser.bits
    best = cost.argmin(axis=1)
    low = cost[np.arange(len(texts)), best]
    if len(parser.languages) > 1:
        second = np.partition(cost, 1, axis=1)[:, 1]
        score = np.where(known, 1 - low / np.maximum(second, 1e-9), 0.0)
    else:
        score = known.astype(float)
    return [parser.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], score.clip(0, 1)
