"""Map extracts in XML: one file read by many tasks, and written extracts read back.
All elements are made up for the tests."""

from __future__ import annotations

import bz2
import os
import random
import tempfile
import xml.etree.ElementTree as ET
from collections import Counter
from xml.sax.saxutils import quoteattr

import pytest
from wayfarer.plans import jobs

TEXTS = ["", " outer ", "O'Neill & <Sons>", "é 𝒳", "line\nbreak\ttab", "a > b/>", "</node>", "x" * 300]


def made_up_extract(n, gap, seed=1):
    pick = random.Random(seed)

    def attr(name, value):
        text = quoteattr(value, {"\n": "&#10;", "\t": "&#9;"})
        return f" {name}={text.replace('&gt;', '>') if pick.random() < 0.5 else text}"

    out = ['<?xml version="1.0" encoding="UTF-8"?>', "<osm>", '<bounds minlat="1"/>']
    for i in range(n):
        kind = "node" if i < n * 0.6 else "way" if i < n * 0.9 else "relation"
        head = f"<{kind}" + attr("id", str(i)) + attr("version", "2") + attr("user", pick.choice(TEXTS))
        if kind == "node":
            head += attr("lat", str(i / 100)) + attr("lon", str(-i / 50))
        refs = [f'<nd ref="{pick.randint(0, n)}" />' for _ in range(pick.choice([1, 5, 200]))] if kind == "way" else [
            f'<member type="{pick.choice(["node", "way"])}" ref="{pick.randint(0, n)}" role=""/>' for _ in range(3)] if kind == "relation" else []
        tags = ["<tag" + attr("k", pick.choice(["name", "amenity"])) + attr("v", pick.choice(TEXTS)) + "/>" for _ in range(pick.randint(0, 3))]
        children = refs + tags
        out.append(head + (f">{gap}{gap.join(children)}{gap}</{kind}>" if children or pick.random() < 0.3 else pick.choice([" />", "/>"])))
    return gap.join([*out, "</osm>"])


def plain(text):
    def number(x, kind):
        return None if x is None else kind(x)

    rows = Counter()
    for e in ET.fromstring(text.encode()):
        if e.tag != "bounds":
            refs = tuple((c.get("type", "node"), int(c.get("ref")), c.get("role")) for c in e if c.tag != "tag")
            rows[(e.tag, int(e.get("id")), int(e.get("version")), e.get("user"), number(e.get("lat"), float), number(e.get("lon"), float),
                  tuple((t.get("k"), t.get("v")) for t in e if t.tag == "tag") or None, refs)] += 1
    return rows


def found(elements):
    return Counter((r.kind, r.id, r.version, r.user_name, r.lat, r.lon, r.tags and tuple(map(tuple, r.tags)), tuple(map(tuple, r.refs)))
                   for r in elements.collect())


@pytest.fixture
def small_ranges(spark):
    """Byte ranges far smaller than some elements."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_clipping_keeps_what_refers_to_the_box(spark):
    text = made_up_extract(400, "\n")
    base = tempfile.mkdtemp(prefix="wayfarer-xml-")
    with open(f"{base}/in.osm", "w", encoding="utf-8", newline="") as f:
        f.write(text.replace("</osm>", text[text.index("<way"):text.index("</way>") + 6] + "</osm>"))
        rows = plain(text)
        rows[next(r for r in rows if r[0] == "way")] += 1
    nodes = {r[1] for r in rows if r[0] == "node" and 0.5 <= r[4] <= 1.2 and -2.2 <= r[5] <= -1.1}
    ways = {r[1] for r in rows if r[0] == "way" and any(ref in nodes for _, ref, _ in r[7])}
    kept = {"node": nodes, "way": ways,
            "relation": {r[1] for r in rows if r[0] == "relation" and any(ref in {"node": nodes, "way": ways}[kind] for kind, ref, _ in r[7])}}
    want = Counter({(r[0], r[1], r[2], len(r[7]), r[6]): n for r, n in rows.items() if r[1] in kept[r[0]]})
    got = Counter((r.kind, r.id, r.version, r.n_refs, r.tags and tuple(map(tuple, r.tags)))
                  for r in jobs.clip_extract(spark, f"{base}/in.osm", (-2.2, 0.5, -1.1, 1.2)).collect())
    assert nodes and ways and kept["relation"] and got == want
