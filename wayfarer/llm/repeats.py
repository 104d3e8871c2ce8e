"""Passages that documents repeat, as windows of a fixed number of symbols.

Windows are gathered into stretches around a named place, so that windows can only be
equal if they lie in stretches of one name.  Names come from one of two methods:

* Words: fixed blocks.  Documents are cut side by side into blocks of half a window,
  and these are the index.  Every run of that length, at every place, is looked up in
  it, many in one row.  A window has a whole block inside wherever it starts, so no repeat is missed.
  Of the runs found in a window, the one with the smallest hash names it.
* Bytes: a window is named by its rarest part, the smallest hash of the shorter runs
  inside it, at its leftmost place.  Neighbouring windows share that place.

Most text ends there, as its names occur once.  Other stretches grow into repeats of
full length: those that are equal as a whole are settled first.  Where stretches have one name but differ, at the edges of repeats,
one of each kind is cut into blocks of windows, counted from the named place.  A
block is named by the text that all its windows share, so an edit that lies in all of
them rules them out at once, and single windows are compared only around its ends.
No step pairs documents: each counts equal keys, so thousands of copies cost no more
than thousands of other rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.session import run_dir

_BASE = 0x9E3779B97F4A7C15 // 8 * 8 + 5  # odd, and its powers spread well
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOL = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> list[np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2 ** 64."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))
        for i, b in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ x >> np.uint64(33)


class Hashes:
    """Hashes of any runs of a sequence of symbols."""

    def __init__(self, symbols: np.ndarray):
        self.n = len(symbols)
        power = _power(self.n + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * power[0][:self.n])])
        self.back = power[1]

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self.back[start])


def byte_symbols(text: bytes) -> np.ndarray:
    return _SYMBOL[np.frombuffer(text, np.uint8)]


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words between ASCII white space."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], (raw != 32) & ((raw < 9) | (raw > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_symbols(text: bytes) -> np.ndarray:
    start, stop = word_bounds(text)
    return _mixed(Hashes(byte_symbols(text)).of(start, stop) + (stop - start).astype(np.uint64))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The leftmost place of the smallest value in each window of `width`."""
    order = np.argsort(values, kind="stable")
    rank = np.empty(len(values), np.int64)
    rank[order] = np.arange(len(values))
    padded = np.concatenate([rank, np.full(-len(rank) % width, len(rank))]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return order[np.minimum(behind[:n], ahead[width - 1:width - 1 + n])]


def stretches(hashes: Hashes, window: int) -> tuple[np.ndarray, ...]:
    """Name, content hash, first and last window, and named place of each stretch."""
    part = max(1, window // 5)
    at = np.arange(hashes.n - part + 1 if hashes.n >= window else 0)
    return _named_by_lowest(hashes, window, part, hashes.of(at, at + part))


def _named_by_lowest(hashes: Hashes, window: int, part: int, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share the smallest value of a run of `part` symbols."""
    if not len(values):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    low = _lowest(values, window - part + 1)
    first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    last = np.concatenate([first[1:], [len(low)]]) - 1
    content = hashes.of(first, last + window) + _mixed((last - first).astype(np.uint64))
    return values[low[first]], content, first, last, low[first]


def blocks(hashes: Hashes, window: int, size: int, first: np.ndarray, last: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut stretches into blocks of up to `size` windows.

    Returns the stretch, name, content hash, and first and last window of each
    block.  Blocks are counted from the named place, so equal windows are always in
    blocks of one number, and these have equal names: the text common to all windows
    that a full block has.
    """
    low, high = (place - last) // size, (place - first) // size
    count = high - low + 1
    stretch = np.repeat(np.arange(len(first)), count)
    number = np.arange(len(stretch)) - np.repeat(np.cumsum(count) - count, count) + low[stretch]
    end = place[stretch] - number * size
    begin = end - size + 1
    name = hashes.of(end, begin + window) + _mixed(number.astype(np.uint64))
    begin, stop = np.maximum(begin, first[stretch]), np.minimum(end, last[stretch])
    extent = ((end - begin) * size + end - stop).astype(np.uint64)
    return stretch, name, hashes.of(begin, stop + window) + _mixed(extent), begin, stop


_UNWANTED = np.uint64((1 << 64) - 1)
_STRETCH = "key bigint, low bigint, name bigint, content bigint, first int, last int, place int"
_BUCKET_CHARS = 1 << 26  # text whose runs share a bucket of the index; a bucket has to fit in a task


def _stretch_rows(found: list[tuple[np.ndarray, ...]], key: pa.Array, low: pa.Array) -> pa.RecordBatch:
    """One batch for the stretches of several texts."""
    row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
    name, content, first, last, place = (np.concatenate(x) for x in zip(*found))
    return pa.RecordBatch.from_arrays(
        [key.take(row), low.take(row), pa.array(name.view(np.int64)), pa.array(content.view(np.int64)),
         *(pa.array(x.astype(np.int32)) for x in (first, last, place))],
        ["key", "low", "name", "content", "first", "last", "place"])


def _by_rarest_part(docs: DataFrame, symbols: Callable, window: int, stored: Callable) -> DataFrame:
    """Every document's stretches, named by their smallest inner hash."""
    def cut(batches):
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                found = [stretches(Hashes(symbols(t.encode())), window) for t in part.column(2).to_pylist()]
                yield _stretch_rows(found, part.column(0), part.column(1))

    return stored(docs.mapInArrow(cut, _STRETCH), "all")


def _packed(values: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as differences, one byte plane after another.  The high
    planes are nearly all zero, which Spark's own compression then removes."""
    return np.diff(values, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel(), dtype=np.uint32)


def _among(values: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which values are in a sorted list."""
    if not len(listed):
        return np.zeros(len(values), bool)
    return listed[np.minimum(np.searchsorted(listed, values), len(listed) - 1)] == values


def _by_fixed_blocks(docs: DataFrame, symbols: Callable, window: int, stored: Callable) -> DataFrame:
    """The stretches around each run that equals a block of another place.

    Documents ask in packs: a pack sends the names of all its runs, shortened to 32
    bits, to the buckets that hold the index, and gets back those that are there and
    occur at more than one place.  Shortened names may find a run too many, never one
    too few; full names are compared afterwards."""
    size = (window + 1) // 2
    packs = stored(docs.withColumn("pack", F.expr("monotonically_increasing_id() div 200")), "packs")
    length = packs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = length // _BUCKET_CHARS + 8

    def runs(text: str) -> tuple[Hashes, np.ndarray]:
        hashes = Hashes(symbols(text.encode()))
        place = np.arange(hashes.n - size + 1 if hashes.n >= window else 0)
        return hashes, hashes.of(place, place + size)

    def short(names: np.ndarray) -> np.ndarray:
        """Bucket and shortened name in one number."""
        return (names >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | names & np.uint64(0xFFFFFFFF)

    def ask(batches):
        for b in batches:
            pack = b.column(0).to_numpy()
            for p in np.unique(pack):
                names = [short(runs(t)[1]) for t in b.column(1).filter(pa.array(pack == p)).to_pylist()]
                every, n = np.unique(np.concatenate(names), return_counts=True)
                sent = every, every[n > 1], np.unique(np.concatenate([x[::size] for x in names]))
                bucket = np.unique(every >> np.uint64(32))
                cuts = [np.searchsorted(x, np.append(bucket, bucket[-1:] + np.uint64(1)) << np.uint64(32)) for x in sent]
                parts = [[_packed(x[i:j].astype(np.uint32)) for i, j in zip(c[:-1], c[1:])] for x, c in zip(sent, cuts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.astype(np.int64)), pa.array(np.full(len(bucket), p)), *(pa.array(x, pa.binary()) for x in parts)],
                    ["bucket", "pack", "names", "twice", "blocks"])

    def answer(asked: pa.Table) -> pa.Table:
        names, twice, blocks = ([_unpacked(x) for x in asked[c].to_pylist()] for c in ("names", "twice", "blocks"))
        index = np.unique(np.concatenate(blocks))
        hits = [x[_among(x, index)] for x in names]
        found, n = np.unique(np.concatenate(hits + twice), return_counts=True)
        found = found[n > 1]
        hits = [_packed(x[_among(x, found)]) for x in hits]
        return pa.table({"pack": asked["pack"], "bucket": asked["bucket"], "hits": pa.array(hits, pa.binary())})

    asked = packs.select("pack", "text").mapInArrow(ask, "bucket bigint, pack bigint, names binary, twice binary, blocks binary")
    hits = stored(asked.groupBy("bucket").applyInArrow(answer, "pack bigint, bucket bigint, hits binary").where("length(hits) > 0"), "hits")

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        wanted = [np.uint64(b) << np.uint64(32) | _unpacked(h).astype(np.uint64)
                  for b, h in zip(answers["bucket"].to_pylist(), answers["hits"].to_pylist())]
        wanted, found = np.sort(np.concatenate([np.zeros(0, np.uint64), *wanted])), []
        for text in texts["text"].to_pylist():
            hashes, names = runs(text)
            # Whether a run is wanted depends on its name alone.  So equal windows hold the
            # same wanted runs, and the smallest name among these names both of them.
            stretch = _named_by_lowest(hashes, window, size, np.where(_among(short(names), wanted), names, _UNWANTED))
            found.append(tuple(x[stretch[0] != _UNWANTED] for x in stretch))
        return pa.Table.from_batches([_stretch_rows(found, *(texts[c].combine_chunks() for c in ("key", "id")))])

    return stored(packs.groupBy("pack").cogroup(hits.groupBy("pack")).applyInArrow(cut, _STRETCH), "all")


def find_repeats(docs: DataFrame, symbols: Callable[[bytes], np.ndarray], window: int, only_earlier: bool,
                 name_stretches: Callable) -> DataFrame:
    """Windows that occur more than once, in `docs` with columns key, id and text.

    Returns key and marks, the first and last windows of runs, for the keys that have
    any.  With only_earlier, a window counts if it also starts in a row with a smaller
    id, otherwise if it starts at any other place.  Rows of one key have equal texts
    and ids.
    """
    spark = docs.sparkSession
    base = run_dir(spark, "repeats")

    def stored(df: DataFrame, name: str) -> DataFrame:
        """Counts are stored before they are joined, so that the join can split a
        name that many rows have."""
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    def settle(rows: DataFrame, sizes: list[int]) -> DataFrame:
        """Runs of repeated windows in `rows`, from `start` to `stop` within `whole`.

        A row stands for n equal stretches or blocks, the first of them in document
        `low`.  Those that differ under one name are cut into blocks of sizes[0]."""
        level = len(sizes)
        kinds = stored(rows.groupBy("name", "content").agg(
            F.sum("n").alias("all_n"), F.min("low").alias("all_low"),
            F.min(F.struct("key", "first", "last", "place")).alias("at")), f"kinds{level}")
        # Rows for several stretches are repeats already, and only serve others to compare with.
        asked = rows if only_earlier else rows.where("n = 1")
        equal = asked.join(kinds.where("all_n > 1").select("name", "content", "all_low"), ["name", "content"])
        equal = (equal.where("all_low < low") if only_earlier else equal).select(
            "whole", "low", "start", F.expr("start + last - first").alias("stop"))
        if not sizes:
            return equal
        mixed = stored(kinds.groupBy("name").agg(F.count("*").alias("kinds"), F.min("all_n").alias("least")).where(
            "kinds > 1" if only_earlier else "kinds > 1 AND least = 1").select("name"), f"mixed{level}")
        inner = stored(_cut_blocks(docs, kinds.join(mixed, "name"), symbols, window, sizes[0]), f"blocks{level}")
        found = stored(settle(inner, sizes[1:]), f"found{level}").select(
            "whole.*", F.col("low").alias("found_low"), F.col("start").alias("skip"), F.col("stop").alias("until"))
        edge = asked.join(found, ["name", "content"]).where("low = found_low" if only_earlier else "true")
        return equal.union(edge.select("whole", "low", F.expr("start + skip"), F.expr("start + until")))

    every = name_stretches(docs, symbols, window, stored)
    again = stored(every.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name"), "again")
    shared = stored(every.join(again, "name"), "shared").withColumns(
        {"n": F.lit(1).cast("long"), "whole": F.col("key"), "start": F.col("first")})
    return settle(shared, [isqrt(window), 1]).groupBy(F.col("whole").alias("key")).agg(
        F.collect_list(F.struct("start", "stop")).alias("marks"))


def _cut_blocks(docs: DataFrame, kinds: DataFrame, symbols: Callable, window: int, size: int) -> DataFrame:
    """The blocks of one stretch of each kind."""
    wanted = kinds.groupBy(F.col("at.key").alias("key")).agg(F.collect_list(F.struct(
        "at.first", "at.last", "at.place", "name", "content", "all_n", "all_low")).alias("cuts"))
    texts = docs.select("key", "text").dropDuplicates(["key"]).join(wanted, "key").select("key", "text", "cuts")

    def spell(batches):
        for b in batches:
            for key, text, cuts in zip(*(c.to_pylist() for c in b.columns)):
                first, last, place, name, content, n, low = np.array([tuple(c.values()) for c in cuts], np.int64).T
                stretch, part, inner, begin, end = blocks(Hashes(symbols(text.encode())), window, size, first, last, place)
                whole = pa.StructArray.from_arrays([pa.array(name[stretch]), pa.array(content[stretch])], ["name", "content"])
                ints = {"first": begin, "last": end, "place": place[stretch], "start": begin - first[stretch]}
                yield pa.RecordBatch.from_pydict({
                    "whole": whole, "n": pa.array(n[stretch]), "low": pa.array(low[stretch]),
                    "key": pa.array(np.full(len(stretch), key, np.int64)), "name": pa.array(part.view(np.int64)),
                    "content": pa.array(inner.view(np.int64)), **{k: pa.array(v.astype(np.int32)) for k, v in ints.items()}})

    return texts.mapInArrow(spell, "whole struct<name: bigint, content: bigint>, n bigint, low bigint, key bigint, "
                                   "name bigint, content bigint, first int, last int, place int, start int")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows with a key for each pair of id and text; a null id counts as the smallest."""
    rows = docs.select(F.col(id_col).alias("own_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.withColumn("key", F.xxhash64("id", "text"))


def _covered(marks: list[dict] | None, window: int, n: int) -> np.ndarray:
    """Which of n symbols lie in a marked window."""
    edges = np.zeros(n + 1, np.int64)
    if marks:
        start, stop = np.array([(m["start"], m["stop"]) for m in marks]).T
        np.add.at(edges, start, 1)
        np.add.at(edges, stop + window, -1)
    return np.cumsum(edges[:n]) > 0


def _remove(docs: DataFrame, id_col: str, text_col: str, symbols: Callable, window: int, only_earlier: bool,
            columns: str, result: Callable[[bytes, list | None], tuple]) -> DataFrame:
    rows = _keyed(docs, id_col, text_col)
    marks = find_repeats(rows.select("key", "id", "text"), symbols, window, only_earlier,
                         _by_fixed_blocks if only_earlier else _by_rarest_part)
    marked = rows.join(marks, "key", "left").select("own_id", "text", "marks")
    names = ["own_id", *(c.split()[0] for c in columns.split(", "))]

    def apply(batches) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = [result(t.encode(), m) for t, m in zip(b.column(1).to_pylist(), b.column(2).to_pylist())]
            if out:
                yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, zip(*out))], names)

    id_type = rows.schema["own_id"].dataType.simpleString()
    return marked.mapInArrow(apply, f"own_id {id_type}, {columns}").withColumnRenamed("own_id", id_col)


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Remove passages of `window` words or more that a document with a smaller id
    has too.

    Returns id_col, n_words, n_removed and kept (the other words, joined by one
    space) for each row of `docs`, repeated ids included.  A null text has no
    words, and a null id counts as the smallest.
    """
    def result(text: bytes, marks: list | None) -> tuple:
        words = text.split()
        gone = _covered(marks, window, len(words))
        kept = [w for w, g in zip(words, gone.tolist()) if not g] if marks else words
        return len(words), len(words) - len(kept), b" ".join(kept).decode()

    return _remove(docs, id_col, text_col, word_symbols, window, True, "n_words bigint, n_removed bigint, kept string", result)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 400) -> DataFrame:
    """Remove strings of `window` bytes or more that occur more than once, in one
    document or several, every time they occur.

    Returns id_col, n_bytes, n_removed, n_spans (removed stretches) and kept (the
    other bytes, which may begin or end within a character) for each row of `docs`,
    repeated ids included.  A null text has no bytes.
    """
    def result(text: bytes, marks: list | None) -> tuple:
        gone = _covered(marks, window, len(text))
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if marks else text
        return len(text), len(text) - len(kept), spans, kept

    return _remove(docs, id_col, text_col, byte_symbols, window, False,
                   "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", result)
