"""Doubles, misspelt searches, peaks and route guides against plain versions.
Places and names are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np

from wayfarer.functions.geodesic import vincenty_inverse
from wayfarer.operators.names import group_doubles, search_misspelt
from wayfarer.operators.peaks import find_peaks

PLACES = "geohash4 string, amenity string, id long, name string, lat double, lon double, rating double"


def metres(a, b):
    return float(vincenty_inverse(*(np.array([x]) for x in (*a, *b)))[0])


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_searches_equal_all_names(spark):
    pick = random.Random(7)
    words = sorted({"".join(pick.choice("abcé ß𝒳") for _ in range(pick.randint(0, 9))) for _ in range(400)} | {"ABC", "abc", "Ébc"})
    searches = sorted({"".join(pick.choice("abcÉ ") for _ in range(pick.randint(0, 9))) for _ in range(150)})
    names = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "name string, n_places long")
    got = Counter((r.search, r.name, r.n_edits) for r in search_misspelt(spark.createDataFrame([(s,) for s in searches], "search string"), names).collect())
    want = Counter((s, w, n) for s in searches for w in words if (n := edits(s.lower(), w.lower())) <= 2)
    assert got == want and len(want) > 500


def crowd(n, seed, spread=0.002):
    pick = random.Random(seed)
    names = ["The Red Lion", "Red Lion ", "The Red Lian", "Queen's Head", "Queens Head", "Costa", "", None]
    spots = [(51 + pick.gauss(0, spread), (pick.gauss(0, spread) + 540) % 360 - 180) for _ in range(n)]
    spots[: n // 5] = [spots[0]] * (n // 5)
    return [(f"g{i % 3}", "pub" if i % 4 else "cafe", i // 2, pick.choice(names), *s, None) for i, s in enumerate(spots)]


def test_doubles_equal_all_pairs(spark):
    rows = crowd(250, 3)
    group = {(r[2], r[0], r[1]): {(r[2], r[0], r[1])} for r in rows}
    plain = {k: (r[3] or "").strip().lower() for k, r in zip(group, rows)}
    for (a, x), (b, y) in combinations(zip(group, rows), 2):
        if x[1] == y[1] and plain[a] and plain[b] and edits(plain[a], plain[b]) * 5 <= max(len(plain[a]), len(plain[b])) and metres(x[4:6], y[4:6]) <= 50:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for k in group[b]:
                    group[k] = group[a]
    want = {k: ("/".join(map(str, (min(g)[1], min(g)[2], min(g)[0]))), len(g)) for k, g in group.items()}
    got = {(r.id, r.geohash4, r.amenity): (r.place_group, r.n_rows) for r in group_doubles(spark.createDataFrame(rows, PLACES)).collect()}
    assert got == want and max(n for _, n in want.values()) > 10


def test_peaks_equal_one_by_one(spark):
    rows = [r for r in crowd(300, 5, 0.05) if r[1] == "pub"]
    near = {i: [j for j, y in enumerate(rows) if metres(x[4:6], y[4:6]) <= 1000] for i, x in enumerate(rows)}
    peaks = []
    for i in sorted(near, key=lambda i: (-len(near[i]), rows[i][2], rows[i][0])):
        if not set(peaks) & set(near[i]):
            peaks.append(i)
    got = [(r["rank"], r.geohash4, r.id, r.n_pubs) for r in find_peaks(spark.createDataFrame(rows, PLACES)).orderBy("rank").collect()]
    assert got == [(n, rows[i][0], rows[i][2], len(near[i])) for n, i in enumerate(peaks, 1)] and len(peaks) > 20
