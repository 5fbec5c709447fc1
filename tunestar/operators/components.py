"""Connected components of a bipartite graph (ids linked through shared labels).

Label propagation with pointer jumping: every id starts as its own label; each
round an id takes the smallest label among ids sharing any of its labels, then
jumps to its label's label. Rounds grow logarithmically with chain length in
practice, each round is two grouped minimums and joins, and lineage is cut with
a reliable checkpoint between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import cut_lineage


def connected_components(edges: DataFrame, nodes: DataFrame, node: str, via: str) -> DataFrame:
    """``node`` → ``component`` (smallest node in its component).

    ``edges`` has columns ``node`` and ``via`` (two nodes are linked when they
    share a ``via`` value); ``nodes`` lists every node, linked or not.
    """
    e = cut_lineage(edges.select(node, via).where(F.col(node).isNotNull() & F.col(via).isNotNull())
                    .distinct())
    labels = cut_lineage(nodes.select(node).where(F.col(node).isNotNull()).distinct()
                         .withColumn("component", F.col(node)))
    # Labels only decrease and are bounded below, so the loop ends.
    while True:
        # Written out, so that the join back can split a label that many nodes share.
        via_min = cut_lineage(e.join(labels, node).groupBy(via).agg(F.min("component").alias("_m")))
        offered = e.join(via_min, via).groupBy(node).agg(F.min("_m").alias("_m"))
        stepped = (labels.join(offered, node, "left")
                   .select(node, F.least("component", F.coalesce("_m", "component")).alias("component")))
        parent = stepped.select(F.col(node).alias("component"), F.col("component").alias("_pc"))
        jumped = (stepped.join(parent, "component", "left")
                  .select(node, F.least("component", F.coalesce("_pc", "component")).alias("component")))
        jumped = cut_lineage(jumped)
        changed = (jumped.join(labels.withColumnRenamed("component", "_old"), node)
                   .where(F.col("component") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def artist_identity_clusters(song_records: DataFrame) -> DataFrame:
    """Artist ids grouped by shared exact names, directly or through chains."""
    edges = song_records.select("artist_id", "artist_name")
    nodes = song_records.select("artist_id")
    comp = connected_components(edges, nodes, "artist_id", "artist_name")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    names = (edges.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
             .join(comp, "artist_id").groupBy("component")
             .agg(F.count_distinct("artist_name").alias("names")))
    return (comp.join(sizes, "component").join(names, "component", "left")
            .select("artist_id", F.col("component").alias("cluster_id"), "cluster_size",
                    F.coalesce("names", F.lit(0)).cast("long").alias("names")))
