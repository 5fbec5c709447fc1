"""Connected components of a large link table.

Alternating large-star and small-star steps (Kiveris et al., 2014): every step
links the neighbours of a node to the smallest of them, so components turn into
stars around their smallest id in a few rounds. Each step is a grouped minimum,
combined before the shuffle, and a join that adaptive execution can split when one
node holds many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import cut_lineage


def _mirrored(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                          F.struct(F.col("b").alias("u"), F.col("a").alias("v"))))
                        .alias("e")).select("e.u", "e.v")


def _star(pairs: DataFrame, keep_self: bool) -> DataFrame:
    """Link every neighbour ``v`` of ``u`` to the smallest id around ``u``."""
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    moved = pairs.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if keep_self:
        moved = moved.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to (id, component): the smallest id reachable, for every linked id.

    Self-links and repeated links change nothing; a null end is no link. An empty
    table gives an empty result.
    """
    stars = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = _mirrored(stars)
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        stars = cut_lineage(_star(large.select(F.col("a").alias("u"), F.col("b").alias("v")), True), "stars")
        found = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            break
        state = tuple(found)
    ends = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.unionByName(stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
