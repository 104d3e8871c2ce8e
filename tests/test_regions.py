"""Regions against a plain point-in-polygon test.  Shapes and points are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

from wayfarer.operators.regions import clip_regions, region_cells, region_edges


def star(lon, lat, size, n, step, pick):
    """A closed line that goes round `step` times, so that its middle can be a hole."""
    return [((lon + size * r * math.cos(a) + 180) % 360 - 180, lat + size * r * math.sin(a))
            for i in range(n) for r, a in [(pick.uniform(0.5, 1), 2 * math.pi * step * i / n)]]


def plain(vertices, lon, lat):
    line = [vertices[0]] if vertices else []
    for x, y in vertices[1:]:
        line.append((line[-1][0] + (x - line[-1][0] + 180) % 360 - 180, y))
    inside = False
    for turn in (-360, 0, 360):
        for (x1, y1), (x2, y2) in zip(line, line[1:] + line[:1]):
            if (y1 > lat) != (y2 > lat):
                inside ^= x1 + (x2 - x1) * (lat - y1) / (y2 - y1) < lon + turn
    return inside


def test_regions_equal_plain_test(spark):
    pick = random.Random(2)
    shapes = {i: star(lon, lat, size, n, step, pick) for i, (lon, lat, size, n, step) in enumerate([
        (10.1, 50.2, 2, 9, 1), (10.1, 50.2, 0.01, 40, 3), (179.9, -17, 3, 11, 1), (-179.95, 0, 1, 12, 5), (0, 0, 40, 7, 2), (15, 78, 1, 5, 2)])}
    shapes |= {10: [(0.0, 0.0), (0.0, 45.0), (45.0, 45.0), (45.0, 0.0)], 11: [(1.0, 1.0), (2.0, 2.0)], 12: [(3.0, 3.0)], 13: []}
    shapes[14] = [p for p in shapes[0][::-1] for _ in range(2)]
    shapes[15] = shapes[0][4:] + shapes[0][:4]
    points = []
    for vertices in list(shapes.values())[:7]:
        lon, lat = vertices[0]
        size = max(abs(y - lat) for _, y in vertices)
        points += [((lon + pick.uniform(-2, 2) * size + 180) % 360 - 180, max(-90, min(90, lat + pick.uniform(-2, 2) * size))) for _ in range(300)]
    points += points[:20]
    regions = spark.createDataFrame(list(shapes.items()), "region_id long, vertices array<struct<lon: double, lat: double>>")
    table = spark.createDataFrame([(i % 700, *p) for i, p in enumerate(points)], "region long, lon double, lat double")
    got = Counter((r.region_id, r.lon, r.lat) for r in clip_regions(table, regions).collect())
    want = Counter((i, *p) for i, v in shapes.items() for p in points if plain(v, *p))
    assert got == want and len({i for i, *_ in want}) >= 8


def test_few_cells_need_a_test(spark):
    square = spark.createDataFrame([(1, [(0.1, 0.1), (0.1, 9.9), (9.9, 9.9), (9.9, 0.1)])], "region_id long, vertices array<struct<lon: double, lat: double>>")
    kinds = dict(region_cells(region_edges(square, "region_id"))[0].groupBy("at_border").count().collect())
    assert kinds[False] > 4 * kinds[True]
