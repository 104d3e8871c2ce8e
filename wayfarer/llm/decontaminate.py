"""Documents that contain test items, found through an inverted index.

The index is built over the test items, which are few, and every passage of the
corpus queries it.  Its terms are pairs of neighbouring words, as single words of
everyday use stand in every passage.  BM25 weights are scaled so that an item's own text scores 1
against it; passages that score at least `least_score` are candidates.  As in
WAND, terms too common to reach that score together never start a search, and
blocks of items whose best weights cannot reach it are skipped.  A candidate is
a leak if the passage holds both the item's question and its answer.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from itertools import repeat
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHINGLE = 5
_BLOCK = 64  # items that share a bound
_PASSIVE = 0.5  # the part of the least score that passive terms may give
_K1, _B = 1.2, 0.75
# ASCII letters in lower case; other ASCII characters but digits part words.
_FOLD = bytes(b if b > 127 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32
              for b in range(256))
# Thai to Lao, Burmese, Khmer, Japanese syllables and Chinese characters: written without spaces.
_SPACELESS = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
# Latin, general, Chinese and full-width punctuation, and the no-break space.
_MARKS = re.compile("[\u00a0-\u00a9\u00ab-\u00b1\u00b4\u00b6-\u00b8\u00bb\u00bf\u2000-\u206f\u3000-\u3003\u3008-\u301f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
_SENTENCE_END = re.compile("[.?!\n\u3002\uff1f\uff01]")


def words_of(text: str) -> list[bytes]:
    """The words of a text; each character of a script without spaces is one."""
    if not text.isascii():
        text = _SPACELESS.sub(r" \g<0> ", _MARKS.sub(" ", text))
    return text.encode().translate(_FOLD).split()


def _shingles(words: list[bytes]) -> set[bytes]:
    k = min(SHINGLE, len(words))
    return {b" ".join(words[i:i + k]) for i in range(len(words) - k + 1)} if k else set()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """An item's last sentence is its answer; a single sentence is all question."""
    sentences = [w for s in _SENTENCE_END.split(text) if (w := words_of(s))]
    if len(sentences) < 2:
        return (sentences or [[]])[0], []
    return [w for s in sentences[:-1] for w in s], sentences[-1]


class ItemIndex:
    """Postings of BM25 weights with a maximum for each term and item block."""

    def __init__(self, texts: tuple[str, ...], least_score: float):
        self.least_score = least_score
        worded = [words_of(t) for t in texts]
        self.longest = max(map(len, worded), default=0)
        self.word: dict[bytes, int] = {}
        for x in worded:
            for w in x:
                self.word.setdefault(w, len(self.word))
        items = [self._pairs(x).tolist() for x in worded]
        counts = [Counter(x) for x in items]
        df = Counter(w for c in counts for w in c)
        mean = sum(map(len, items)) / max(1, len(items))
        weight = []
        for c, x in zip(counts, items):
            own = {w: log(1 + (len(items) - df[w] + 0.5) / (df[w] + 0.5)) * n * (_K1 + 1)
                   / (n + _K1 * (1 - _B + _B * len(x) / mean)) for w, n in c.items()}
            total = sum(own.values())
            weight.append({w: v / total for w, v in own.items()})
        # Common terms come first.  They stay passive while they give no item
        # more than a part of the least score.
        postings: dict[int, list[tuple[int, float]]] = {}
        for i, own in enumerate(weight):
            for w, v in own.items():
                postings.setdefault(w, []).append((i, v))
        order = sorted(postings, key=lambda w: (-df[w], w))
        passive_sum = np.zeros(len(items))
        active = []
        for t, w in enumerate(order):
            at, v = (np.array(x) for x in zip(*postings[w]))
            if (passive_sum[at] + v < _PASSIVE * least_score).all():
                passive_sum[at] += v
            else:
                active.append(t)
        rows = [postings[w] for w in order]
        self.pairs = np.sort(np.array(order, np.int64))
        self.term = np.argsort(np.array(order, np.int64))
        # The most that an active term gives of what an item still needs.  A
        # passage whose terms give less than 1 in all reaches no item.
        self.share = np.zeros(len(rows) + 1)  # the last stands for unknown words
        for t in active:
            self.share[t] = max(v / (least_score - passive_sum[i]) for i, v in rows[t]) + 1e-9
        self.starts = np.cumsum([0, *map(len, rows)])
        self.item = np.array([i for r in rows for i, _ in r], np.int64)
        self.weight = np.array([v for r in rows for _, v in r])
        tops = [sorted({b: max(v for i, v in r if i // _BLOCK == b) for b in {i // _BLOCK for i, _ in r}}.items())
                for r in rows]
        self.top_starts = np.cumsum([0, *map(len, tops)])
        self.top_block = np.array([b for r in tops for b, _ in r], np.int64)
        self.top = np.array([v for r in tops for _, v in r])
        self.parts = [tuple(_shingles(x) for x in question_and_answer(t)) for t in texts]

    def _pairs(self, words: list[bytes]) -> np.ndarray:
        """A number for each pair of neighbouring words, -1 if one is unknown."""
        n = np.fromiter(map(self.word.get, words, repeat(-1)), np.int64, len(words))
        return np.where((n[:-1] >= 0) & (n[1:] >= 0), n[:-1] << 32 | n[1:], -1)

    def _terms(self, words: list[bytes]) -> np.ndarray:
        pairs = self._pairs(words)
        terms = np.full(len(pairs), len(self.pairs))
        known = np.flatnonzero(pairs >= 0)
        at = np.searchsorted(self.pairs, pairs[known]).clip(max=max(0, len(self.pairs) - 1))
        same = self.pairs[at] == pairs[known]
        terms[known[same]] = self.term[at[same]]
        return terms

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """Items that reach the least score with these distinct terms."""
        least = self.least_score - 1e-9
        tops = _ranges(self.top_starts, terms)
        live = np.bincount(self.top_block[tops], self.top[tops]) >= least
        if not live.any():
            return []
        at = _ranges(self.starts, terms)
        at = at[live[self.item[at] // _BLOCK]]
        score = np.bincount(self.item[at], self.weight[at])
        return [(i, float(score[i])) for i in np.flatnonzero(score >= least).tolist()]

    def leaks(self, text: str, least_overlap: float) -> dict[int, tuple[float, float, float]]:
        """Items found in a text: the score, and the shares of the question's
        and the answer's shingles that the best passage holds."""
        words = words_of(text)
        unknown = len(self.share) - 1
        terms = self._terms(words)
        # Passages overlap by the longest item's length, so one holds all of it.
        half = max(1, self.longest)
        sums = np.add.reduceat(self.share[terms], np.arange(0, len(terms), half)) if len(terms) else np.zeros(0)
        sums[:-1] += sums[1:].copy()
        found: dict[int, tuple[float, float, float]] = {}
        for p in np.flatnonzero(sums >= 1).tolist():
            own = np.unique(terms[p * half:(p + 2) * half])
            shingles = None
            for i, score in self.search(own[own < unknown]):
                if shingles is None:
                    passage = words[p * half:(p + 2) * half]
                    by_length = {k: {b" ".join(passage[j:j + k]) for j in range(len(passage) - k + 1)}
                                 for k in range(1, SHINGLE + 1)}
                    shingles = set().union(*by_length.values())
                overlap = [len(s & shingles) / len(s) if s else 1.0 for s in self.parts[i]]
                if min(overlap) >= least_overlap:
                    found[i] = max(found.get(i, (0.0, 0.0, 0.0)), (score, *overlap))
        return found


def _ranges(starts: np.ndarray, of: np.ndarray) -> np.ndarray:
    """The positions starts[x] to starts[x + 1] - 1 for each x, in a row."""
    begin, sizes = starts[of], starts[of + 1] - starts[of]
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + sizes, sizes)


@lru_cache(maxsize=2)
def _index(texts: tuple[str, ...], least_score: float) -> ItemIndex:
    return ItemIndex(texts, least_score)


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", least_score: float = 0.5,
               least_overlap: float = 0.8, items_per_index: int = 5000) -> DataFrame:
    """Every test item that a document contains.

    Returns a row for each document row and item: id_col, item_id, score,
    question_overlap and answer_overlap.  All words of all texts are searched.
    Null texts and texts of fewer than two words neither contain anything nor
    are found: a single word says nothing about where a text comes from.

    An index holds about `items_per_index` items; more items take more passes
    over the documents, so a worker's memory does not depend on their number.
    """
    tests = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).where(
        "text IS NOT NULL").distinct()
    passes = max(1, -(-tests.count() // items_per_index))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    schema = T.StructType([rows.schema["id"], tests.schema["item_id"], *(
        T.StructField(c, T.DoubleType()) for c in ("score", "question_overlap", "answer_overlap"))])
    item_type = tests.select("item_id").limit(0).toArrow().schema.field(0).type
    found = None
    for p in range(passes):
        part = [r for r in tests.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == p).orderBy("text", "item_id").collect()
                if len(words_of(r["text"])) > 1]
        hits = rows.mapInArrow(_searcher(pa.array([r["item_id"] for r in part], item_type), tuple(r["text"] for r in part),
                                         least_score, least_overlap, schema), schema)
        found = hits if found is None else found.union(hits)
    return found.withColumnRenamed("id", id_col)


def _searcher(item_ids: pa.Array, texts: tuple[str, ...], least_score: float, least_overlap: float, schema: T.StructType):
    def search(batches):
        index = _index(texts, least_score)
        for b in batches:
            at, out = [], []
            for row, text in enumerate(b.column(1).to_pylist()):
                for i, result in index.leaks(text, least_overlap).items():
                    at.append(row)
                    out.append((i, *result))
            if out:
                item, *numbers = zip(*out)
                yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(at)), item_ids.take(pa.array(item)),
                                                  *(pa.array(n, pa.float64()) for n in numbers)], schema.names)

    return search
