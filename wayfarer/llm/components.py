"""Connected components of a table of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.saved import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, whole numbers) but the roots.

    ``component`` is the smallest node reachable. In a large-star step every
    node ties its larger neighbours to its smallest one, in a small-star step
    its smaller neighbours and itself; repeated, this leaves one star around
    the smallest node of each component. Every step sums up neighbours before
    it joins them, so no node's neighbours are gathered in one place.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component_edges")
    state = None
    while True:
        print_of = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if print_of == state or not print_of[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = print_of
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(small.union(least.select("a", "low")).distinct(), "component_edges")
