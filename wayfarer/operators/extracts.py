"""Cutting a region out of a map extract, with what refers to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .nodes import clip_bbox


def clip_elements(elements: DataFrame, west: float, south: float, east: float, north: float) -> DataFrame:
    """The elements that belong to a box: the nodes in it, edges included, the ways that
    refer to one of these, and the relations with one of these nodes or ways as a member.

    `elements` is laid out as `sources.osm_xml.read_osm_elements` gives it.  It is passed
    over several times, so store it first.  Repeated elements stay repeated.  A relation
    that only another relation would keep is dropped.
    """
    nodes = clip_bbox(elements.where("kind = 'node'"), west, south, east, north)
    kept = nodes.select("kind", F.col("id").alias("ref")).distinct()
    ways = _referring(elements.where("kind = 'way'"), kept)
    kept = kept.union(ways.select("kind", "id").distinct())
    return nodes.union(ways).union(_referring(elements.where("kind = 'relation'"), kept))


def _referring(elements: DataFrame, kept: DataFrame) -> DataFrame:
    """Elements that refer to a kept one.  Versions of an element can differ in their
    references, so each is told apart by these too."""
    keyed = elements.withColumn("state", F.xxhash64("refs"))
    links = keyed.select("id", "state", F.inline("refs")).join(kept, ["kind", "ref"], "left_semi")
    return keyed.join(links.select("id", "state").distinct(), ["id", "state"], "left_semi").select(elements.columns)
