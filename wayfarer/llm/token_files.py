"""Token ids in patched frame-of-reference files.

A file holds the ids of a run of documents.  Ids are cut into blocks of 1,024.
A block stores its minimum and the differences from it, packed at the width
that fits most of them; the high bits of the few larger ones go to an exception
list.  An index at the end of the file gives every block's start, so a reader
can jump to any token without reading what comes before.

Layout, all numbers little-endian:

    blocks      packed differences, one bit plane after another, then the
                exceptions' places (16 bits each) and high parts (32 bits each)
    index       per block: start (64 bits), minimum (32), exceptions (16), width (8)
    documents   per document: id (64 bits), number of tokens (64)
    footer      blocks, tokens, documents, start of the index (64 bits each), `PFORIDS1`

Documents lie in ascending order of their ids, across files too.  Writers name
files at random and report them when they are complete, so what a lost or
repeated task has left behind is never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.alignment import SPLIT

BLOCK = 1024
PACKED_SHARE = 0.9  # of a block's values fit the packed width
MAGIC = b"PFORIDS1"
INDEX = np.dtype([("start", "<u8"), ("low", "<u4"), ("patches", "<u2"), ("width", "u1")])
DOCUMENT = np.dtype([("id", "<i8"), ("tokens", "<u8")])
_FLUSH = BLOCK * 2048  # tokens held before blocks are written


def pack(values: np.ndarray, start: int = 0) -> tuple[bytes, np.ndarray]:
    """Blocks of `values` (32-bit unsigned) and their index entries; the last
    block is filled up with its last value."""
    if not len(values):
        return b"", np.zeros(0, INDEX)
    values = values.astype(np.uint32)
    grid = np.concatenate([values, np.full(-len(values) % BLOCK, values[-1], np.uint32)]).reshape(-1, BLOCK)
    low = grid.min(axis=1)
    grid = grid - low[:, None]
    # The width that holds the chosen percentile of each block.
    k = int(BLOCK * PACKED_SHARE)
    width = np.ceil(np.log2(np.partition(grid, k, axis=1)[:, k].astype(np.float64) + 1)).astype(np.int64)
    high = (grid.astype(np.uint64) >> width[:, None].astype(np.uint64)).astype(np.uint32)
    row, place = np.nonzero(high)
    patches = np.bincount(row, minlength=len(grid))
    ends = np.cumsum(patches)
    place16, high32 = place.astype("<u2"), high[row, place].astype("<u4")
    packed: list[bytes] = [b""] * len(grid)
    for w in np.unique(width):
        of = np.flatnonzero(width == w)
        planes = [np.packbits((grid[of] >> np.uint32(b) & np.uint32(1)).astype(np.uint8), axis=1)
                  for b in range(int(w))]
        joined = np.concatenate(planes, axis=1) if planes else np.zeros((len(of), 0), np.uint8)
        for i, part in zip(of.tolist(), joined):
            packed[i] = part.tobytes()
    blocks = [p + place16[e - n:e].tobytes() + high32[e - n:e].tobytes()
              for p, e, n in zip(packed, ends.tolist(), patches.tolist())]
    index = np.zeros(len(grid), INDEX)
    sizes = np.array([len(b) for b in blocks], np.uint64)
    index["start"] = start + np.cumsum(sizes) - sizes
    index["low"], index["patches"], index["width"] = low, patches, width
    return b"".join(blocks), index


def unpack(data: bytes, index: np.ndarray, start: int = 0) -> np.ndarray:
    """The values of consecutive blocks; `data` begins at `start` of the file."""
    raw = np.frombuffer(data, np.uint8)
    grid = np.zeros((len(index), BLOCK), np.uint32)
    at = index["start"].astype(np.int64) - start
    width = index["width"].astype(np.int64)
    plane = BLOCK // 8
    for w in np.unique(width):
        of = np.flatnonzero(width == w)
        values = np.zeros((len(of), BLOCK), np.uint32)
        for b in range(int(w)):
            bits = raw[(at[of] + b * plane)[:, None] + np.arange(plane)]
            values |= np.unpackbits(bits, axis=1).astype(np.uint32) << np.uint32(b)
        grid[of] = values
    for i in np.flatnonzero(index["patches"]).tolist():
        n, p = int(index["patches"][i]), int(at[i] + width[i] * plane)
        place = np.frombuffer(data, "<u2", n, p)
        grid[i, place] |= np.frombuffer(data, "<u4", n, p + 2 * n) << np.uint32(width[i])
    return (grid + index["low"][:, None]).ravel()


def _store(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_file(path: str, documents: Iterator[tuple[int, np.ndarray]]) -> tuple[int, int]:
    """Write one file; returns its numbers of documents and tokens."""
    store, place = _store(path)
    store.create_dir(os.path.dirname(place), recursive=True)
    ids, sizes, indexes, held, n_held, at = [], [], [], [], 0, 0
    with store.open_output_stream(place) as out:
        def flush(last: bool) -> None:
            nonlocal held, n_held, at
            values = np.concatenate(held) if held else np.zeros(0, np.uint32)
            cut = len(values) if last else len(values) // BLOCK * BLOCK
            data, index = pack(values[:cut], at)
            out.write(data)
            indexes.append(index)
            held, n_held, at = [values[cut:]], len(values) - cut, at + len(data)

        for doc, tokens in documents:
            ids.append(doc)
            sizes.append(len(tokens))
            held.append(tokens)
            n_held += len(tokens)
            if n_held >= _FLUSH:
                flush(last=False)
        flush(last=True)
        index = np.concatenate(indexes)
        table = np.zeros(len(ids), DOCUMENT)
        table["id"], table["tokens"] = ids, sizes
        out.write(index.tobytes() + table.tobytes())
        out.write(np.array([len(index), sum(sizes), len(ids), at], "<u8").tobytes() + MAGIC)
    return len(ids), sum(sizes)


class TokenFile:
    """Random access to the tokens and documents of a file."""

    def __init__(self, path: str):
        store, place = _store(path)
        self.file = store.open_input_file(place)
        size = self.file.size()
        tail = self.file.read_at(40, size - 40)
        if tail[32:] != MAGIC:
            raise ValueError(f"{path} is no complete token file")
        blocks, self.n_tokens, docs, self.data_end = (int(x) for x in np.frombuffer(tail[:32], "<u8"))
        rest = self.file.read_at(size - 40 - self.data_end, self.data_end)
        self.index = np.frombuffer(rest, INDEX, blocks)
        self.documents = np.frombuffer(rest, DOCUMENT, docs, blocks * INDEX.itemsize)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Tokens start to stop - 1; only the blocks that hold them are read."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, -(-stop // BLOCK)
        begin = int(self.index["start"][first])
        end = int(self.index["start"][last]) if last < len(self.index) else self.data_end
        values = unpack(self.file.read_at(end - begin, begin), self.index[first:last], begin)
        return values[start - first * BLOCK:stop - first * BLOCK]

    def __iter__(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Each document's id, the number of tokens before it and its tokens."""
        ends = np.cumsum(self.documents["tokens"].astype(np.int64))
        at = 0
        while at < len(ends):
            start = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, start + _FLUSH)))
            values = self.tokens(start, int(ends[to - 1]))
            for i in range(at, to):
                begin = int(ends[i - 1]) if i else 0
                yield int(self.documents["id"][i]), begin, values[begin - start:int(ends[i]) - start]
            at = to

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self.file.close()


class WordCachingEncoder:
    """A byte-level BPE tokenizer that remembers the words it has met.

    A space before a visible character always starts a new piece of such a
    tokenizer, so texts are encoded word by word.  A text with other white
    space around its spaces is encoded whole.  New words are cut where the
    tokenizer cuts them, so that `word,` and `word` share the ids of ` word`.
    """

    CACHED_WORDS = 1_000_000
    CACHED_PIECES = 1_500_000

    def __init__(self, tokenizer_file: str):
        import regex
        from tokenizers import Tokenizer

        # White space as Unicode has it, which is what the tokenizer goes by.
        self.findall = regex.compile(SPLIT.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        # Ids as they are written: 32 bits each.
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = False
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cut(self, word: str) -> list[str]:
        """The pieces of a word after a space.  Most are letters, or these and a sign."""
        if word.isalpha():
            return [" " + word]
        if word[-1] in ".,;:!?" and word[:-1].isalpha():
            return [" " + word[:-1], word[-1]]
        return self.findall(" " + word)

    def _learn(self, words: list[str]) -> None:
        if len(self.pieces) > self.CACHED_PIECES:
            self.pieces = {}
        cut = list(map(self._cut, words))
        new = list(set(chain.from_iterable(cut)).difference(self.pieces))
        self.pieces.update(zip(new, self._encode(new)))
        ids = self.pieces.__getitem__
        self.words.update(zip(words, [ids(p[0]) if len(p) == 1 else b"".join(map(ids, p)) for p in cut]))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.words) > self.CACHED_WORDS:
            self.words = {}
        split = [t.split(" ") for t in texts]
        new = set(chain.from_iterable(split)).difference(self.words)
        spaced = {w for w in new if not w[:1].isalnum() and (not w or not w[0].isprintable() or w[0].isspace())}
        self._learn(list(new - spaced))
        whole = [any(s in t for s in self.special) or not spaced.isdisjoint(words[1:]) for t, words in zip(texts, split)]
        first = self._encode([t if w else words[0] for t, w, words in zip(texts, whole, split)])
        ids = self.words.__getitem__
        return [np.frombuffer(head if w else head + b"".join(map(ids, words[1:])), np.uint32)
                for words, w, head in zip(split, whole, first)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordCachingEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task on each core
    return WordCachingEncoder(tokenizer_file)


def byte_bpe(tokenizer_file: str) -> Callable[[list[str]], list[np.ndarray]]:
    """An encoder for `write_token_files`, loaded once in each worker."""
    return lambda texts: _encoder(tokenizer_file)(texts)


def write_token_files(docs: DataFrame, folder: str, encode: Callable[[list[str]], list[np.ndarray]],
                      end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, append `end_id` and write the ids under
    `folder`, which all workers share, in ascending order of id_col.

    Returns one row for each file: path, part (its place in the order),
    n_docs and n_tokens.  A null text counts as empty.  Rows with a null id
    come first and are stored with the smallest 64-bit number.  Rows that
    repeat an id are all written.  An empty table writes no file.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = (rows.repartitionByRange(n, "id").sortWithinPartitions("id", "text")
               .withColumn("part", F.spark_partition_id()))

    def write(batches):
        def documents(first):
            for batch in chain([first], batches):
                for at in range(0, batch.num_rows, 500):
                    piece = batch.slice(at, 500)
                    for doc, ids in zip(piece.column(0).to_pylist(), encode(piece.column(1).to_pylist())):
                        yield doc, np.append(ids, np.uint32(end_id))

        first = next((b for b in batches if b.num_rows), None)
        if first is not None:
            path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.pfor"
            n_docs, n_tokens = write_file(path, documents(first))
            yield pa.RecordBatch.from_pydict({"path": [path], "part": first.column(2).slice(0, 1),
                                              "n_docs": [n_docs], "n_tokens": [n_tokens]})

    files = ordered.mapInArrow(write, "path string, part int, n_docs bigint, n_tokens bigint")
    # The list of files is kept, so no later step writes them again.
    return files.checkpoint()


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files that `write_token_files` lists, read from
    the files: doc_id, start (tokens of all documents before it), n_tokens and
    ids_crc32 of the ids as 32-bit little-endian numbers."""
    spark: SparkSession = files.sparkSession
    # A row for each file: few, whatever the number of documents.
    offset = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.select("path", offset.alias("offset"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(batches):
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with TokenFile(path) as f:
                    rows = [(doc, before + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                            for doc, start, ids in f]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.repartition(n, "path").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
