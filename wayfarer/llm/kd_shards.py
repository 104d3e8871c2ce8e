"""Training shards of near-equal size, each from one region of the metadata.

The corpus is a cloud of points whose axes are metadata columns.  A k-d tree cuts
it along the axis on which a part is widest, at the weighted median of the bytes,
until each leaf holds one shard's bytes.  A shard then has documents of similar
length, language and source.

Copies of a text share a shard.  Large groups of copies are dealt first, each into the
emptiest shard; there are few of them, at most twenty for each shard.  The tree then fills
the room that is left.

Medians are found in a few counting passes.  A pass sums the bytes in a thousand
bins for all parts at once, and the next one looks only into the bin that holds
the median.  No rows move, and the driver sees a bounded number of sums.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.session import run_dir

BINS = 1000
LARGE_GROUP = 0.05  # of a shard's bytes: heavier groups of equal texts are dealt first
SALTS = 64  # tasks that share the rows of one text
_TOLERANCE = 0.002  # of a shard's bytes: a bin this light is not looked into
_UNIT = 1 << 30


@dataclass
class _Part:
    """A node of the tree: a run of shards, and its cut once that is known."""

    first: int
    room: list[float]  # bytes that each of its shards can still take
    axis: str = ""
    low: int = 0
    high: int = 0
    below: int = 0  # bytes in front of `low`
    want: float = 0.0
    cut: int | None = None
    sides: tuple[_Part, _Part] | None = None

    @property
    def shards(self) -> int:
        return len(self.room)

    @property
    def width(self) -> int:
        return -(-(self.high - self.low + 1) // BINS)

    def leaves(self) -> list[_Part]:
        return [x for s in self.sides for x in s.leaves()] if self.sides else [self]

    def choose(self, leaf) -> Column:
        """`leaf(part)` for the part that a row belongs to."""
        if not self.sides:
            return leaf(self)
        left, right = self.sides
        return F.when(F.col(self.axis) < self.cut, left.choose(leaf)).otherwise(right.choose(leaf))


def category(column: str) -> Column:
    """A text column as an axis: equal values lie at one place."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(column).cast("string"), F.lit(""))), F.lit(_UNIT))


def magnitude(value: Column) -> Column:
    """A non-negative number as an axis, on a logarithmic scale."""
    return (F.log2(F.coalesce(value, F.lit(0)).cast("double") + 1) * (_UNIT // 64)).cast("long")


def shard_documents(docs: DataFrame, n_shards: int, axes: dict[str, Column], id_col: str = "doc_id",
                    text_col: str = "text", row_bytes: int = 16) -> DataFrame:
    """Deal all rows of `docs` into shards 0 to n_shards - 1.

    Returns id_col, size (UTF-8 bytes of the text and `row_bytes`), text_crc32,
    shard and slot (the row's place in its shard, from 0) for each row, repeated
    ids included.  `axes` gives the metadata as whole numbers below 2 ** 30, as
    `category` and `magnitude` do.  A null text has no bytes and the checksum of
    an empty one.

    Rows with equal texts share a shard.  Only a group that no shard has room for is
    divided, by its ids' hashes.
    """
    spark = docs.sparkSession
    names = [f"axis_{i}" for i in range(len(axes))]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("group"),
        F.pmod(F.xxhash64(id_col), F.lit(SALTS)).alias("salt"), *[a.cast("long").alias(n) for n, a in zip(names, axes.values())])
    base = run_dir(spark, "shards")
    rows.write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")

    total = rows.agg(F.sum("size")).first()[0] or 0
    share = max(1.0, total / n_shards)
    # Copies lie at one point, that of the smallest metadata among them.  Each salt of a
    # group gets the sums of the whole group, so its rows are joined in many tasks.
    group = Window.partitionBy("group")
    groups = rows.groupBy("group", "salt").agg(F.sum("size").alias("size"), F.count("*").alias("n"), *[F.min(n).alias(n) for n in names])
    groups = groups.select("group", "salt", F.sum("size").over(group).alias("group_size"), F.sum("n").over(group).alias("n"),
                           *[F.min(n).over(group).alias(f"low_{n}") for n in names]).where("n > 1")
    groups.write.parquet(f"{base}/groups")
    groups = spark.read.parquet(f"{base}/groups")
    dealt, room = _deal_large_groups(groups, n_shards, share)
    divided = (F.col("group_size") > LARGE_GROUP * share) & F.col("dealt").isNull()
    # The low bits set rows with equal metadata apart.
    apart = F.pmod(F.when(divided, F.xxhash64("id", "group")).otherwise(F.col("group")), F.lit(1 << 32))
    placed = rows.join(groups.join(F.broadcast(dealt), "group", "left"), ["group", "salt"], "left").select(
        "id", "size", "text_crc32", "dealt", *[(F.shiftleft(F.coalesce(f"low_{n}", n), 32) + apart).alias(n) for n in names])
    placed.write.parquet(f"{base}/points")
    points = spark.read.parquet(f"{base}/points")

    tree = _Part(0, room)
    if total:
        _grow(tree, points.where("dealt IS NULL"), names, share)
    shard = F.coalesce("dealt", tree.choose(lambda p: F.lit(p.first)))
    return _number(points.withColumn("shard", shard)).withColumnRenamed("id", id_col)


def _deal_large_groups(groups: DataFrame, n_shards: int, share: float) -> tuple[DataFrame, list[float]]:
    """The shard of each large group that fits into one, and the room left in all shards.
    There are at most n_shards / LARGE_GROUP such groups, whatever the input."""
    large = groups.where(F.col("group_size").between(LARGE_GROUP * share, share)).select("group", "group_size").distinct()
    room, dealt = [share] * n_shards, []
    for r in large.orderBy(F.desc("group_size"), "group").collect():
        emptiest = max(range(n_shards), key=room.__getitem__)
        if r["group_size"] <= room[emptiest]:
            room[emptiest] -= r["group_size"]
            dealt.append({"group": r["group"], "dealt": emptiest})
    rows = F.from_json(F.lit(json.dumps(dealt)), "array<struct<group: bigint, dealt: int>>")
    return groups.sparkSession.range(1).select(F.inline(rows)), room


def _grow(tree: _Part, points: DataFrame, names: list[str], share: float) -> None:
    """Cut all parts that are due for more than one shard, level by level."""
    spread: dict[str, int] = {}
    while open_parts := [p for p in tree.leaves() if p.shards > 1]:
        part = tree.choose(lambda p: F.lit(p.first))
        ranges = {r["part"]: r for r in points.groupBy(part.alias("part")).agg(
            F.sum("size").alias("size"), *[f(n).alias(f"{k}_{n}") for n in names for k, f in (("min", F.min), ("max", F.max))]
        ).collect()}
        for p in open_parts:
            r = ranges.get(p.first)
            width = {n: r[f"max_{n}"] - r[f"min_{n}"] for n in names} if r else dict.fromkeys(names, 0)
            spread = spread or {n: max(1, w) for n, w in width.items()}  # that of the whole table
            p.axis = max(names, key=lambda n: width[n] / spread[n])
            p.low, p.high = (r[f"min_{p.axis}"], r[f"max_{p.axis}"]) if r else (0, 0)
            p.want = (r["size"] if r else 0) * sum(p.room[:p.shards // 2]) / max(1.0, sum(p.room))
        while due := [p for p in open_parts if p.cut is None]:
            _look_closer(tree, points, due, share)
        for p in open_parts:
            left = p.shards // 2
            p.sides = (_Part(p.first, p.room[:left]), _Part(p.first + left, p.room[left:]))


def _look_closer(tree: _Part, points: DataFrame, due: list[_Part], share: float) -> None:
    """One pass: find the bin that holds each part's cut."""
    wanted = {p.first for p in due}

    def bin_of(p: _Part) -> Column:
        if p.first not in wanted or p.shards < 2:
            return F.lit(None).cast("long")
        return F.when(F.col(p.axis).between(p.low, p.high), F.expr(
            f"{p.first * BINS}L + ({p.axis} - {p.low}L) div {p.width}L"))

    sums: dict[int, dict[int, int]] = {}
    for r in points.groupBy(tree.choose(bin_of).alias("bin")).agg(F.sum("size").alias("size")).where(
            "bin IS NOT NULL").collect():
        sums.setdefault(r["bin"] // BINS, {})[r["bin"] % BINS] = r["size"]
    for p in due:
        width, bins = p.width, sums.get(p.first, {0: 0})
        for b in sorted(bins):
            if p.below + bins[b] >= p.want or b == max(bins):
                break
            p.below += bins[b]
        start = p.low + b * width
        if width == 1 or bins[b] <= _TOLERANCE * share:
            p.cut = start if p.want - p.below < bins[b] / 2 else start + width
        else:
            p.low, p.high = start, min(p.high, start + width - 1)


def _number(rows: DataFrame) -> DataFrame:
    """Add each row's place in its shard, in the order of ids."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (rows.repartitionByRange(n, "shard", "id").sortWithinPartitions("shard", "id")
               .select("id", "size", "text_crc32", "shard", F.spark_partition_id().alias("task"),
                       F.monotonically_increasing_id().alias("at")).checkpoint())
    # One row for each shard in each task.
    runs = ordered.groupBy("task", "shard").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("task")) - F.col("n")
    runs = runs.select("task", "shard", (before - F.col("first")).alias("shift"))
    return ordered.join(runs, ["task", "shard"]).select(
        "id", "size", "text_crc32", "shard", (F.col("at") + F.col("shift")).alias("slot"))
