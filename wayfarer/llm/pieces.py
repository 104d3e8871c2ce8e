"""SentencePiece byte-pair encoding and decoding in vectorised merge rounds.

The model file gives the pieces and their scores; the merging itself works on
flat numpy arrays.  Every distinct word of a batch lies in one symbol array.
Words are cut where no piece holds the letters on both sides, as no merge can cross
such a place.  A round finds the best-ranked mergeable pair of each part, merges it,
starting from the left, in all parts at once, and compacts the array.  Rounds go on
until no pair is left.  A part of hundreds of letters, as in encoded data, would need
a round for nearly every pair; its pairs wait in a queue instead.

Words are independent because no piece of a supported model continues past a
space, which `PieceModel` checks.  Ids and decoded text equal those of the
sentencepiece library.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.llm.batches import by_bytes

SPACE = "▁"  # how pieces write a space
_NONE = np.iinfo(np.int64).max
_CACHED_WORDS = 400_000
_LONG = 100  # letters of a part whose pairs are queued

# Bytes that are no UTF-8 decode to one replacement character each.
codecs.register_error("replace_each", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class PieceModel:
    """Pieces, merge ranks and the text of each id, read from a model file."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            proto.ParseFromString(f.read())
        norm, kinds = proto.normalizer_spec, proto.pieces[0].Type
        if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or not norm.escape_whitespaces):
            raise ValueError("only byte-pair models that keep the text as it is are supported")
        self.size = len(proto.pieces)
        self.id_of: dict[str, int] = {}
        score = np.zeros(self.size)
        self.byte_id = np.zeros(256, np.int64)
        spelled = []
        self.is_byte = np.zeros(self.size, bool)
        for i, p in enumerate(proto.pieces):
            text = b""
            if p.type == kinds.NORMAL:
                if SPACE in p.piece.lstrip(SPACE):
                    raise ValueError("a piece continues past a space")
                self.id_of[p.piece], score[i] = i, p.score
                text = p.piece.replace(SPACE, " ").encode()
            elif p.type == kinds.BYTE:
                value = int(p.piece[3:5], 16)
                self.byte_id[value], self.is_byte[i] = i, True
                text = bytes([value])
            elif p.type not in (kinds.CONTROL, kinds.UNKNOWN):
                raise ValueError("user-defined and unused pieces are not supported")
            spelled.append(text)
        self.bos = next(i for i, p in enumerate(proto.pieces) if p.piece == "<s>")
        self.eos = next(i for i, p in enumerate(proto.pieces) if p.piece == "</s>")
        self.lengths = np.array([len(t) for t in spelled], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self._rank_pairs(score)

    def _rank_pairs(self, score: np.ndarray) -> None:
        """Every way to join two pieces into a third, ranked by the third's
        score.  Equal scores share a rank."""
        _, rank = np.unique(-score, return_inverse=True)
        joins = [(self.id_of[p[:k]], self.id_of[p[k:]], i) for p, i in self.id_of.items()
                 for k in range(1, len(p)) if p[:k] in self.id_of and p[k:] in self.id_of]
        left, right, into = np.array(joins, np.int64).reshape(-1, 3).T
        order = np.argsort(left * self.size + right)
        self.pair, self.into = (left * self.size + right)[order], into[order]
        self.pair_rank = rank[self.into]
        # A piece that can at once grow into one of equal or better rank has to
        # be merged one at a time, as the growth comes before the next merge.
        self.alone = np.zeros(self.size, bool)
        for part in (left, right):
            self.alone[part[rank[into] <= rank[part]]] = True
        # Neighbouring letters in any piece.
        inside = {x for p in self.id_of for x in zip(p, p[1:])}
        self.spanned = np.array(sorted(self.id_of[a] * self.size + self.id_of[b] for a, b in inside
                                       if a in self.id_of and b in self.id_of), np.int64)

    @cached_property
    def joins(self) -> dict[int, tuple[int, int]]:
        """Rank and result of each pair that can be joined."""
        return dict(zip(self.pair.tolist(), zip(self.pair_rank.tolist(), self.into.tolist())))

    def _merge_queued(self, letters: np.ndarray) -> list[int]:
        """Merge the pairs of one long part by rank, then from the left."""
        rank, _ = self.find(letters[:-1], letters[1:])
        at = np.flatnonzero(rank != _NONE)
        queue = (rank[at] << 32 | at).tolist()
        heapify(queue)
        n, symbol = len(letters), letters.tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        find, size = self.joins.get, self.size
        while queue:
            pair = heappop(queue)
            i = pair & 0xFFFFFFFF
            left, gone = symbol[i], after[i]
            if left < 0 or gone == n or not (hit := find(left * size + symbol[gone])) or hit[0] != pair >> 32:
                continue  # one of the two has been merged since
            new, end = symbol[i], after[i] = hit[1], after[gone]
            symbol[gone] = -1
            if end < n:
                before[end] = i
                if hit := find(new * size + symbol[end]):
                    heappush(queue, hit[0] << 32 | i)
            start = before[i]
            if start >= 0 and (hit := find(symbol[start] * size + new)):
                heappush(queue, hit[0] << 32 | start)
        return [x for x in symbol if x >= 0]

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of joining each left symbol with the right one."""
        key = left * self.size + right
        at = np.searchsorted(self.pair, key).clip(max=len(self.pair) - 1)
        hit = (self.pair[at] == key) & (left >= 0) & (right >= 0)
        return np.where(hit, self.pair_rank[at], _NONE), self.into[at]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each word.
        Words are not empty and write spaces as pieces do."""
        sizes = np.array([len(w) for w in words], np.int64)
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters, spot = np.unique(points, return_inverse=True)
        # Letters without a piece get negative symbols, which never merge.
        known = np.array([self.id_of.get(chr(c), -1 - int(c)) for c in letters], np.int64)
        symbol = known[spot]
        owner = np.repeat(np.arange(len(words)), sizes)
        # Letters without a piece are cut off, so long parts have none.
        key = symbol[:-1] * self.size + symbol[1:]
        at = np.searchsorted(self.spanned, key).clip(max=len(self.spanned) - 1)
        whole = (self.spanned[at] == key) & (symbol[:-1] >= 0) & (symbol[1:] >= 0) & (owner[1:] == owner[:-1])
        first = np.flatnonzero(np.r_[True, ~whole])
        owner, lengths = owner[first], np.diff(np.r_[first, len(symbol)])
        word = np.repeat(np.arange(len(first)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        for part in np.flatnonzero(lengths > _LONG).tolist():
            merged = self._merge_queued(symbol[first[part]:first[part] + lengths[part]])
            done.append((np.full(len(merged), part), np.array(merged, np.int64)))
        short = lengths[word] <= _LONG
        symbol, word = symbol[short], word[short]
        while len(symbol):
            rank = np.full(len(symbol), _NONE)
            into = np.zeros(len(symbol), np.int64)
            rank[:-1], into[:-1] = self.find(symbol[:-1], symbol[1:])
            rank[:-1][word[1:] != word[:-1]] = _NONE
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(rank, first)
            lengths = np.diff(np.r_[first, len(word)])
            best = np.repeat(best, lengths)
            ended = best == _NONE
            if ended.any():
                done.append((word[ended], symbol[ended]))
            pick = self._leftmost((rank == best) & ~ended, into, word)
            symbol = np.where(pick, into, symbol)
            keep = ~ended
            keep[1:] &= ~pick[:-1]
            symbol, word = symbol[keep], word[keep]
        word = np.concatenate([w for w, _ in done])
        symbol = np.concatenate([s for _, s in done])
        order = np.argsort(word, kind="stable")
        return self._spell_unknown(symbol[order], owner[word[order]], len(words))

    def _leftmost(self, match: np.ndarray, into: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The matches to merge now: every second one of those that overlap,
        from the left, and only a word's first if its result grows at once."""
        at = np.flatnonzero(match)
        if not len(at):
            return match
        new_run = np.r_[True, (at[1:] != at[:-1] + 1) | (into[at[1:]] != into[at[:-1]])]
        start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
        new_word = np.r_[True, word[at[1:]] != word[at[:-1]]]
        head = np.flatnonzero(new_word)[np.cumsum(new_word) - 1]
        # Pairs of different pieces with one rank are merged singly too.
        mixed = np.logical_or.reduceat(self.alone[into[at]] | (into[at] != into[at[head]]),
                                       np.flatnonzero(new_word))[np.cumsum(new_word) - 1]
        take = np.where(mixed, new_word, (np.arange(len(at)) - start) % 2 == 0)
        out = np.zeros(len(match), bool)
        out[at[take]] = True
        return out

    def _spell_unknown(self, symbol: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace letters without a piece by their bytes' ids."""
        if (symbol < 0).any():
            width = np.ones(len(symbol), np.int64)
            unknown = np.flatnonzero(symbol < 0)
            spelled = [chr(-1 - s).encode("utf-8", "replace") for s in symbol[unknown].tolist()]
            width[unknown] = [len(b) for b in spelled]
            new = np.repeat(symbol, width)
            new[new < 0] = self.byte_id[np.frombuffer(b"".join(spelled), np.uint8)]
            symbol, word = new, np.repeat(word, width)
        return symbol, np.bincount(word, minlength=n)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; begin and end ids have none."""
        ids = ids[self.lengths[ids] > 0]
        if not len(ids):
            return ""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        source = np.arange(ends[-1]) + np.repeat(self.starts[ids] - ends + sizes, sizes)
        raw = self.spelling[source].tobytes()
        # The first piece starts with the space that encoding has added.
        if not self.is_byte[ids[0]] and raw[:1] == b" ":
            raw = raw[1:]
        return raw.decode("utf-8", "replace_each")


class PieceCodec:
    """Encodes texts through a bounded cache of the words met so far."""

    def __init__(self, model_file: str):
        self.model = PieceModel(model_file)
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode words that are new and append them to the cache."""
        ids, sizes = self.model.encode_words([SPACE + w.replace(" ", SPACE) for w in words])
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text with begin and end ids."""
        if len(self.number) > _CACHED_WORDS:
            self._forget()
        split = [_words(t) for t in texts]
        new = {w for words in split for w in words}.difference(self.number)
        if new:
            self._learn(sorted(new))
        out = []
        for words in split:
            n = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
            begin = self.ends[n]
            sizes = self.ends[n + 1] - begin
            total = np.cumsum(sizes)
            ids = np.empty(2 + (int(total[-1]) if len(n) else 0), np.int32)
            ids[0], ids[-1] = self.model.bos, self.model.eos
            if len(n):
                ids[1:-1] = self.ids[np.arange(total[-1]) + np.repeat(begin - total + sizes, sizes)]
            out.append(ids)
        return out

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids)


def _words(text: str) -> list[str]:
    """The words of a text, each without the one space before it; further
    spaces stay in front of the word they precede."""
    text = text.replace(SPACE, " ")
    if not text:
        return []
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [w[1:] for w in re.findall(r" +[^ ]+| +$", " " + text)]


@lru_cache(maxsize=1)
def _codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def model_path(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """A model in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns id_col, ids (with begin and end ids) and decoded for each row,
    repeated ids included.  A null text counts as empty.  The model file has
    to be at the same path on every worker.
    """
    return _code(docs, model_file, id_col, text_col, "ids array<int>, decoded string", _ids_and_text)


def digest_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """As `encode_pieces`, but returns n_tokens and the SHA-256 digests of the
    ids (little-endian, 32 bits) and of the decoded text."""
    return _code(docs, model_file, id_col, text_col,
                 "n_tokens bigint, ids_sha256 string, decoded_sha256 string", _digests)


def _ids_and_text(codec: PieceCodec, ids: list[np.ndarray]) -> list[pa.Array]:
    return [pa.array(ids, pa.list_(pa.int32())), pa.array([codec.decode(x) for x in ids], pa.string())]


def _digests(codec: PieceCodec, ids: list[np.ndarray]) -> list[pa.Array]:
    from hashlib import sha256

    return [pa.array([len(x) for x in ids], pa.int64()),
            pa.array([sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], pa.string()),
            pa.array([sha256(codec.decode(x).encode()).hexdigest() for x in ids], pa.string())]


def _code(docs: DataFrame, model_file: str, id_col: str, text_col: str, columns: str, result) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["id"], *T._parse_datatype_string(columns).fields])

    def encode(batches):
        codec = _codec(model_file)
        for batch in batches:
            for part in by_bytes(batch, 1, 500):
                ids = codec.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *result(codec, ids)], schema.names)

    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)
