"""Hard negatives: rows of another label that score nearly as high as a true match.

Anchors are scored against all rows, block by block.  The anchors of a block are joined
into a minimum spanning tree.  A row's score at an anchor differs from its score at the
anchor's parent by at most the length of the edge between them times the row's norm.  So
the parent's scores bound those of the child, and only rows whose bounds reach into the
window that is searched are scored again.

Vectors are whole numbers, so scores are exact and ties are real.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.session import run_dir

ROWS_PER_BLOCK = 4096
ANCHORS_PER_BLOCK = 256
_EXACT = 1 << 53  # doubles hold all whole numbers below


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The minimum spanning tree of the vectors, from the first one: the order in which
    they join, and each one's parent and distance to it."""
    x = vectors.astype(np.float64)
    n = len(x)
    near, parent, open_ = np.full(n, np.inf), np.zeros(n, np.int64), np.ones(n, bool)
    order, at = np.zeros(n, np.int64), 0
    for i in range(n):
        order[i], open_[at] = at, False
        d = np.sqrt(((x - x[at]) ** 2).sum(axis=1))
        closer = open_ & (d < near)
        near[closer], parent[closer] = d[closer], at
        at = int(np.argmin(np.where(open_, near, np.inf)))
    near[0] = 0
    return order, parent, near


def scores_in_windows(anchors: np.ndarray, tree: tuple[np.ndarray, ...], rows: np.ndarray,
                      window: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor with the rows that it was scored against and their scores.

    `window(anchor, low, high)` tells from the bounds of all scores which rows are wanted.
    """
    norm = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))
    longest = np.sqrt((anchors.astype(np.float64) ** 2).sum(axis=1)).max(initial=0)
    # Doubles multiply faster, and are exact while all sums are small enough.
    kind = np.float64 if longest * norm.max(initial=0) < _EXACT and len(rows) else np.int64
    a, x = anchors.astype(kind), rows.astype(kind)
    low = np.empty((len(a), len(x)))
    high = np.empty_like(low)
    for i, parent, edge in zip(tree[0].tolist(), tree[1][tree[0]].tolist(), tree[2][tree[0]].tolist()):
        if i == tree[0][0]:
            low[i], high[i] = -np.inf, np.inf
        else:
            # Widened a little, against rounding.
            reach = edge * norm * (1 + 1e-9) + np.abs(low[parent]) * 1e-12 + 1e-3
            low[i], high[i] = low[parent] - reach, high[parent] + reach
        wanted = np.flatnonzero(window(i, low[i], high[i])) if i != tree[0][0] else np.arange(len(x))
        if 2 * len(wanted) > len(x):
            scores = (x @ a[i])[wanted]
        else:
            scores = x[wanted] @ a[i]
        low[i, wanted] = high[i, wanted] = scores
        yield i, wanted, scores.astype(np.int64)


def _packed(rows: DataFrame, size: int, more: str = "") -> DataFrame:
    """Rows of one label or of neighbouring ones in blocks of at most `size`: ids,
    labels and vectors, the smallest and the largest label, and further array columns."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    extra = [c.split()[0] for c in more.split(", ") if c]
    schema = "first bigint, last bigint, ids array<bigint>, labels array<bigint>, vectors binary" + "".join(f", {c}" for c in more.split(", ") if c)

    def pack(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                ids, labels, vectors, *others = part.columns
                values = vectors.flatten().to_numpy().astype("<i8").tobytes()
                row = [labels[0], labels[-1], ids, labels, values, *others]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.as_py() if isinstance(x, pa.Scalar) else x], _type(x)) for x in row],
                    ["first", "last", "ids", "labels", "vectors", *extra])

    return rows.repartitionByRange(n, "label", "id").sortWithinPartitions("label", "id").select(
        "id", "label", "vector", *extra).mapInArrow(pack, schema)


def _type(x) -> pa.DataType:
    return pa.binary() if isinstance(x, bytes) else x.type if isinstance(x, pa.Scalar) else pa.list_(x.type)


def _vectors(data: pa.Scalar, n: int) -> np.ndarray:
    return np.frombuffer(data.as_py(), "<i8").reshape(n, -1)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the k highest scores, ties by smaller id."""
    if len(scores) > 4 * k:
        edge = np.partition(scores, -k)[-k]
        near = np.flatnonzero(scores >= edge)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", scale: int = 256, n_positives: int = 5, n_negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    A component x counts as floor(scale * x), and a score is the inner product with the
    anchor; higher scores come first, ties by smaller id.  An anchor's positives are its
    first n_positives other rows of its label.  A positive's negatives are the first
    n_negatives rows of other labels with a score from low_percent to high_percent of the
    positive's.  Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; positives without negatives give no row.

    Ids and labels are whole numbers.  Rows without an id, a label or a vector, or with a
    component that is null or not finite, take no part.  Of rows that share an id, the one
    with the smallest label and vector counts.  Shorter vectors end in zeros.
    """
    spark = rows.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    clean = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    path = run_dir(spark, "negatives")
    clean.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("r")).select("id", "r.*").write.parquet(f"{path}/rows")
    clean = spark.read.parquet(f"{path}/rows")
    size = clean.agg(F.max(F.size("vector"))).first()[0] or 0
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))
    clean = clean.withColumn("vector", F.concat("vector", padding))
    _packed(clean, ROWS_PER_BLOCK).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks").select(*[F.col(c).alias(f"row_{c}") for c in ("first", "last", "ids", "labels", "vectors")])
    anchors = clean.where("is_anchor")

    positives = _best_of_pairs(
        _packed(anchors, ANCHORS_PER_BLOCK), blocks, F.expr("first <= row_last AND row_first <= last"), _positives(n_positives),
        "anchor_id bigint, positive_id bigint, positive_score bigint", ["anchor_id"], "positive_score", "positive_id", n_positives)
    positives.write.parquet(f"{path}/positives")
    matches = spark.read.parquet(f"{path}/positives").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("positive_id").alias("positives"), F.collect_list("positive_score").alias("scores"))
    matched = _packed(anchors.join(matches, "id"), ANCHORS_PER_BLOCK, "positives array<array<bigint>>, scores array<array<bigint>>")
    return _best_of_pairs(
        matched, blocks, F.expr("first < last OR row_first < row_last OR first <> row_first"),
        _negatives(n_negatives, low_percent, high_percent),
        "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
        ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _best_of_pairs(anchors: DataFrame, blocks: DataFrame, related: Column, search, columns: str, key: list[str],
                   score: str, other: str, k: int) -> DataFrame:
    """Search every pair of related blocks, and keep the k best finds of each key."""
    found = blocks.join(anchors, related).mapInArrow(search, columns)
    order = Window.partitionBy(*key).orderBy(F.col(score).desc(), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _pairs(batches) -> Iterator[tuple]:
    """Pairs of blocks: the anchors' ids, labels, vectors and further columns, then the rows' ids, labels and vectors."""
    for batch in batches:
        for i in range(batch.num_rows):
            x = {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}
            ids, labels, row_ids, row_labels = (x[c].values.to_numpy() for c in ("ids", "labels", "row_ids", "row_labels"))
            yield x, ids, labels, _vectors(x["vectors"], len(ids)), row_ids, row_labels, _vectors(x["row_vectors"], len(row_ids))


def _positives(k: int):
    def search(batches):
        for _, ids, labels, anchors, row_ids, row_labels, rows in _pairs(batches):
            def others(i: int) -> np.ndarray:
                return (row_labels == labels[i]) & (row_ids != ids[i])

            def may_be_first(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                mine = others(i)
                floor = low[mine]
                return mine & (high >= (np.partition(floor, -k)[-k] if len(floor) > k else -np.inf))

            out = []
            for i, at, scores in scores_in_windows(anchors, spanning_tree(anchors), rows, may_be_first):
                mine = others(i)[at]
                at, scores = at[mine], scores[mine]
                best = _first(scores, row_ids[at], k)
                out.append((np.full(len(best), ids[i]), row_ids[at[best]], scores[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                             ["anchor_id", "positive_id", "positive_score"])
    return search


def _negatives(k: int, low_percent: int, high_percent: int):
    def search(batches):
        for x, ids, labels, anchors, row_ids, row_labels, rows in _pairs(batches):
            positives, positive_scores = ([np.array(v) for v in x[c].as_py()] for c in ("positives", "scores"))
            # The lowest and the highest score of each window.
            floors = [-(-s * low_percent // 100) for s in positive_scores]
            tops = [s * high_percent // 100 for s in positive_scores]

            def in_a_window(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                return (row_labels != labels[i]) & (high >= floors[i].min()) & (low <= tops[i].max())

            out = [(np.zeros(0, np.int64),) * 5]
            for i, at, scores in scores_in_windows(anchors, spanning_tree(anchors), rows, in_a_window):
                other = row_labels[at] != labels[i]
                at, scores = at[other], scores[other]
                for positive, score, floor, top in zip(positives[i], positive_scores[i], floors[i], tops[i]):
                    inside = np.flatnonzero((scores >= floor) & (scores <= top))
                    best = inside[_first(scores[inside], row_ids[at[inside]], k)]
                    out.append((*(np.full(len(best), v) for v in (ids[i], positive, score)), row_ids[at[best]], scores[best]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in zip(*out)],
                ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return search
