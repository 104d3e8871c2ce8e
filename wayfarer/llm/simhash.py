"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits, in a ring of four segments.  If two fingerprints
differ in at most three bits, some segment starts a chain in which one segment
has no difference, two have at most one, three at most two.  One difference leaves
a half of the second segment equal.  So fingerprints meet only where a whole segment
and a half of the next are equal, and a pair is dropped as soon as its chain exceeds
the budget; the few that are left get the full bit count.

Fingerprints that share these bits are compared in blocks of bounded size,
however many there are.  A block reports the links that connect its members, not
every pair of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.components import connected_components

SEGMENTS, SEGMENT_BITS = 4, 16
BLOCK = 1000  # fingerprints in a block, about
_SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The fingerprint of a UTF-8 text: a bit is set if over half of the
    shingles' hashes have it.  A text without words gives zero."""
    from xxhash import xxh64_intdigest

    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(shingle_words, len(words))
    stops = ends[k - 1:].tolist()
    starts = [0, *(ends[:len(stops) - 1] + 1).tolist()]
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, map(slice, starts, stops)), repeat(_SEED)),
                         np.uint64, len(stops))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8)
        counts += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3) -> DataFrame:
    """id_col and fingerprint (64 bits as a signed number) for each row."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def hashed(batches):
        for b in batches:
            prints = np.array([simhash(t.encode(), shingle_words) for t in b.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(hashed, f"id {id_type}, fingerprint bigint").withColumnRenamed("id", id_col)


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints at `max_bits` (0 to 3) or
    fewer differing bits.  `prints` has one column of distinct fingerprints."""
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits has to be 0 to {SEGMENTS - 1}")
    name = prints.columns[0]
    # Rotated so that the segment that has to be equal comes first.  The key adds either
    # half of the next segment, and tells which.
    turned = prints.select(F.explode(F.array(*[F.struct(
        F.lit(i).alias("turn"), F.expr(_rotated(name, i * SEGMENT_BITS)).alias("f")) for i in range(SEGMENTS)])).alias("x"))
    first, halves = F.shiftrightunsigned("x.f", 48), [F.shiftrightunsigned("x.f", bits).bitwiseAND(F.lit(0xFF)) for bits in (40, 32)]
    keyed = turned.select("x.turn", "x.f", F.explode(F.array(*[
        ((first * 256 + half) * SEGMENTS + F.col("x.turn")) * 2 + i for i, half in enumerate(halves)])).alias("key"))
    blocks = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select(
        "key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("f"), F.col("blocks")).cast("int")
    placed = keyed.join(blocks, "key").withColumn("own", own).select(
        "key", "turn", "f", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "own")
    cells = placed.select(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "turn", "f")

    def link(batches):
        for cell, turn, f in _whole_cells(batches):
            a, b = _connect(cell, f, max_bits)
            back = (turn[a] * SEGMENT_BITS).astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_rotate_right(f[x], back).view(np.int64)) for x in (a, b)], ["a", "b"])

    n = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cells.repartition(n, "cell").sortWithinPartitions("cell").mapInArrow(link, "a bigint, b bigint")


def _rotated(name: str, bits: int) -> str:
    return f"shiftleft(`{name}`, {bits}) | shiftrightunsigned(`{name}`, {64 - bits})" if bits else f"`{name}`"


def _rotate_right(x: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return np.where(bits > 0, x >> bits | x << (np.uint64(64) - bits) % np.uint64(64), x)


def _whole_cells(batches) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Columns of sorted rows, cut only where a new cell starts."""
    held = None
    for b in batches:
        new = [b.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        rows = new if held is None else [np.concatenate(x) for x in zip(held, new)]
        last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
        if last:
            yield rows[0][:last], rows[1][:last], rows[2][:last].view(np.uint64)
        held = [x[last:] for x in rows]
    if held is not None and len(held[0]):
        yield held[0], held[1], held[2].view(np.uint64)


def _connect(cell: np.ndarray, f: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of links that connect the near fingerprints of each cell."""
    root = np.arange(len(f))
    cell_end = np.searchsorted(cell, cell, side="right")
    first = np.arange(len(f))
    links: list[tuple[int, int]] = []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = int(root[x])
        return x

    step = 0
    while True:
        step += 1
        first = first[first + step < cell_end[first]]
        if not len(first):
            break
        i = first[root[first] != root[first + step]]
        differ = f[i] ^ f[i + step]
        # The first segment is equal; longer chains may differ in more bits.
        for length in range(2, SEGMENTS + 1):
            chain = np.bitwise_count(differ >> np.uint64(64 - length * SEGMENT_BITS))
            near = chain <= (length * max_bits // SEGMENTS if length < SEGMENTS else max_bits)
            i, differ = i[near], differ[near]
        joined = False
        for x in i.tolist():
            p, q = find(x), find(x + step)
            if p != q:
                root[max(p, q)] = min(p, q)
                links.append((x, x + step))
                joined = True
        while joined and (root[root] != root).any():
            root = root[root]
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Groups of near-duplicate documents.

    Returns id_col, fingerprint (64 bits as a signed number) and component_id
    for each row of `docs`, repeated ids included.  component_id is the smallest
    id that links reach, the document's own included; a null id is reached but
    never named, unless all ids of the group are null.  Null, empty and blank
    texts have fingerprint zero and are linked like any other.
    """
    prints = fingerprint_documents(docs, id_col, text_col, shingle_words).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")).checkpoint()
    groups = connected_components(link_fingerprints(nodes.select("fingerprint"), max_bits))
    of_node = nodes.join(groups, nodes["fingerprint"] == groups["node"], "left").select(
        nodes["fingerprint"], "least", F.coalesce("component", nodes["fingerprint"]).alias("component"))
    least = of_node.groupBy("component").agg(F.min("least").alias("component_id"))
    named = of_node.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
