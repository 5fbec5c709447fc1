"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors again and again along random directions, near the median,
until a leaf is expected to hold a few hundred. Vectors close to a split go to both sides,
so near neighbours are rarely parted, and hardly ever in all trees. Vectors are compared
within leaves only, by exact cosine.

All nodes of one level share their direction and threshold. The forest is therefore a
small matrix for any number of vectors, and any task can tell whether two vectors met in
an earlier tree or leaf: every link is counted once without writing out pairs. A leaf
reports a number of links for each vector and the components it found, not its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.components import components
from tunestar.llm.frames import whole_groups
from tunestar.session import cut_lineage

LEAST_COSINE = 0.95
TREES = 6
LEAF_ROWS = 400
#: Larger leaves are compared in tiles of two slices, each of half as many rows.
TILE_ROWS = 1024
#: Half-width of the overlap at a split, in standard deviations of a random unit vector's projection.
OVERLAP = 0.16
#: Vectors, chosen by the hash of their id, from which the thresholds are taken.
SAMPLE_ROWS = 20_000


class Forest(NamedTuple):
    directions: np.ndarray  # trees x levels x dimensions
    thresholds: np.ndarray  # trees x levels
    margin: float

    def sides(self, units: np.ndarray, tree: int) -> np.ndarray:
        """-1, 0 or 1 for each vector and level: left of the split, on both sides, or right."""
        off = units @ self.directions[tree].T - self.thresholds[tree]
        return np.where(np.abs(off) <= self.margin, 0, np.sign(off)).astype(np.int8)


def unit_vectors(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """Vectors of length one in double precision; shorter ones are filled with zeros."""
    out = np.zeros((len(vectors), dimensions))
    for i, v in enumerate(vectors):
        # Scaling by the largest part first keeps very large and very small vectors finite.
        out[i, :len(v)] = np.asarray(v, dtype=np.float64) / np.abs(np.asarray(v, dtype=np.float64)).max()
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def grow_forest(sample: np.ndarray, rows: int, trees: int = TREES, leaf_rows: int = LEAF_ROWS) -> Forest:
    """Random directions, with thresholds near the sample's medians, for ``rows`` vectors."""
    random = np.random.default_rng(17)
    levels = max(0, int(np.ceil(np.log2(max(rows, 1) / leaf_rows))))
    directions = random.normal(size=(trees, levels, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    quantiles = random.uniform(0.45, 0.55, (trees, levels))
    thresholds = np.array([[np.quantile(sample @ d, q) for d, q in zip(*tree)] for tree in zip(directions, quantiles)])
    return Forest(directions, thresholds.reshape(trees, levels), OVERLAP / np.sqrt(sample.shape[1]))


def leaves(sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for every leaf a vector belongs to, from its sides at each level."""
    rows, codes = np.arange(len(sides)), np.zeros(len(sides), dtype=np.int64)
    for level in range(sides.shape[1]):
        side = sides[rows, level]
        left, right = side <= 0, side >= 0
        rows, codes = np.concatenate([rows[left], rows[right]]), np.concatenate([codes[left] * 2, codes[right] * 2 + 1])
    return rows, codes


def _grouped(forest, dimensions: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = unit_vectors(batch["embedding"], dimensions)
            for tree in range(len(forest.value.directions)):
                rows, codes = leaves(forest.value.sides(units, tree))
                yield batch.iloc[rows].assign(tree=tree, leaf=codes)[["tree", "leaf", "id", "copies", "embedding"]]
    return run


def first_meetings(forest: Forest, units: np.ndarray, tree: int, leaf: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether this leaf is the first of all trees and leaves in which rows i and j meet."""
    fresh = np.ones(len(i), dtype=bool)
    for t in range(tree + 1):
        sides = forest.sides(units, t)
        together = (sides[i] * sides[j] >= 0).all(axis=1)
        if t < tree:
            fresh &= ~together
        else:
            # Of the leaves two vectors share in one tree, the leftmost counts.
            right = (sides[i] > 0) | (sides[j] > 0)
            code = np.zeros(len(i), dtype=np.int64)
            for level in range(sides.shape[1]):
                code = code * 2 + right[:, level]
            fresh &= code == leaf
    return fresh


def _compared(forest, dimensions: int, least_cosine: float) -> Callable:
    def links(own: pd.DataFrame) -> pd.DataFrame:
        tree, leaf = int(own["tree"].iloc[0]), int(own["leaf"].iloc[0])
        units = unit_vectors(own["embedding"], dimensions)
        size, part = own["embedding"].map(len).to_numpy(), own["slice"].to_numpy()
        i, j = np.nonzero(np.triu(units @ units.T >= least_cosine, 1))
        # A tile of two slices leaves the pairs within one of them to that slice's own tile.
        fits = (size[i] == size[j]) & ((part[i] != part[j]) | own["alone"].iloc[0])
        i, j = i[fits], j[fits]
        fresh = first_meetings(forest.value, units, tree, leaf, i, j)
        i, j = i[fresh], j[fresh]
        ids, copies = own["id"].to_numpy(), own["copies"].to_numpy()
        found = np.bincount(i, copies[j], len(own)) + np.bincount(j, copies[i], len(own))
        lowest, before = ids.copy(), None
        while before is None or (before != lowest).any():
            before = lowest.copy()
            np.minimum.at(lowest, i, before[j])
            np.minimum.at(lowest, j, before[i])
        linked = found > 0
        return pd.DataFrame({"id": ids[linked], "links": found[linked].astype(np.int64), "lowest": lowest[linked]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["tree", "leaf", "tile"], TILE_ROWS):
            for _, own in rows.groupby(["tree", "leaf", "tile"], sort=False):
                yield links(own)
    return run


def _tiled(rows: DataFrame) -> DataFrame:
    """Leaf rows with their slice and tile: every two slices of a large leaf meet in one tile."""
    sizes = rows.groupBy("tree", "leaf").agg(F.count(F.lit(1)).alias("members"))
    slices = F.when(F.col("members") > TILE_ROWS, F.ceil(F.col("members") * 2 / TILE_ROWS)).otherwise(1).cast("int")
    cut = rows.join(sizes, ["tree", "leaf"]).withColumn("n", slices)
    cut = cut.withColumn("slice", F.pmod(F.xxhash64("id"), F.col("n")).cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    tile = F.least("slice", "other") * F.col("n") + F.greatest("slice", "other")
    return (cut.select("tree", "leaf", tile.alias("tile"), "slice",
                       (F.col("slice") == F.col("other")).alias("alone"), "id", "copies", "embedding")
            .repartition("tree", "leaf", "tile").sortWithinPartitions("tree", "leaf", "tile"))


def _comparable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def vector_duplicates(embeddings: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``embeddings`` (vec_id, embedding, ...).

    Vectors of cosine ``least_cosine`` or more are linked; ``n_links`` counts the others
    linked directly, ``component_id`` is the smallest vec_id reachable and ``kept`` marks
    that vector. Vectors that are null, empty, zero or hold null or non-finite parts link
    with nothing, and neither do vectors of different lengths. Equal vectors are compared
    once and counted as often as they occur. Further columns are ignored; an empty table
    gives an empty result.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", F.when(_comparable(F.col("embedding")), F.col("embedding")).alias("embedding"))
    different = cut_lineage(rows.where("embedding is not null").groupBy("embedding")
                            .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    count, dimensions = different.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < max(1, int(1_000_000 * min(1, SAMPLE_ROWS / count)))
    sample = different.where(share).select("embedding").toPandas()
    if sample.empty:
        sample = different.select("embedding").limit(1).toPandas()
    forest = spark.sparkContext.broadcast(grow_forest(unit_vectors(sample["embedding"], dimensions), count))
    kind = embeddings.schema["embedding"].dataType.simpleString()
    grouped = cut_lineage(different.mapInPandas(
        _grouped(forest, dimensions), f"tree int, leaf long, id long, copies long, embedding {kind}"), "leaves")
    found = cut_lineage(_tiled(grouped).mapInPandas(
        _compared(forest, dimensions, least_cosine), "id long, links long, lowest long"), "links")
    reached = components(found.select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    linked = (different.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(reached, "id", "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return rows.join(linked, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
