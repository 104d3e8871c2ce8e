"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from wayfarer.llm import hard_negatives
from wayfarer.llm.hard_negatives import mine_hard_negatives, scores_in_windows, spanning_tree

SCHEMA = "vec_id long, label int, embedding array<float>, id string, first int"


def plain(rows, step):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in whole:
        if a % step:
            continue
        score = {i: sum(x * y for x, y in zip(v, whole[a][1])) for i, (_, v) in whole.items()}
        order = sorted((i for i in whole if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][0] == whole[a][0]][:5]:
            fit = [i for i in order if whole[i][0] != whole[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(fit[:3], 1)}
    return out


def made_up_rows(n):
    """Vectors around one centre for each label, in steps that make ties, with one common label."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    labels = np.where(rng.random(n) < 0.4, 0, rng.integers(0, 6, n))
    vectors = np.round(centres[labels] + rng.normal(size=(n, 8)) * 0.6, 1).astype(np.float32)
    return [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors))]


def test_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 60)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 7)
    rows = made_up_rows(700)
    nan = float("nan")
    rows += [(700, None, rows[0][2]), (705, 1, None), (710, 1, [None, 1.0]), (715, 2, [nan] * 8), (720, 2, [float("inf")] * 8),
             (725, 3, []), (730, 9, [1.0, 2.0]), (None, 1, rows[0][2])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[:50]], SCHEMA)
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(rows, 5)


def test_without_anchors_or_rows(spark):
    for rows in ([], [(1, 1, [1.0], "", 0)]):
        assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect() == []


def test_bounds_spare_rows_but_lose_none():
    rng = np.random.default_rng(1)
    anchors = np.round(100 + rng.normal(size=(40, 16)) * 3).astype(np.int64)
    rows = np.round(rng.normal(size=(2000, 16)) * 100).astype(np.int64)
    true, scored = anchors @ rows.T, 0
    for i, at, scores in scores_in_windows(anchors, spanning_tree(anchors), rows, lambda i, low, high: high >= 60_000):
        assert (scores == true[i, at]).all() and set(np.flatnonzero(true[i] >= 60_000)) <= set(at)
        scored += len(at)
    assert scored < 0.5 * true.size
