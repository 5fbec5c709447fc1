"""Insert-if-absent on several unique keys: the first writer wins on every key.

A candidate row is accepted when no earlier *accepted* row shares any of its key
values. For rows (1, A), (2, A), (2, B) taken in that order the result is
(1, A) and (2, B): the second row loses on the name A, and so does not block id 2
for the third. De-duplicating by each key in turn would wrongly drop (2, B).

The greedy rule is sequential, so it runs in rounds. Among undecided rows, a row
that comes first in each of its key groups is certainly accepted, because every
earlier row sharing a key with it has already been decided and none of those was
accepted (the accepted ones would have removed it). Each round accepts those
rows, removes the undecided rows that share a key with them, and repeats. The
globally first undecided row is always accepted, so the loop ends; clean data
finishes in one round and each further round only sees rows in conflict chains.

Only key values that several rows share can defeat a row. Their first rows are
written out, so the joins with them have a side of known size: it is broadcast when
small, and one value shared by most rows is split over many tasks when it is not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import cut_lineage

_ORD = "_fw_order"


def first_writer_wins(candidates: DataFrame, keys: Sequence[str], order: Sequence[str],
                      taken: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Rows of ``candidates`` accepted under first-writer-wins on every key.

    ``order`` lists the columns that define arrival order (ascending); ties are
    broken by the keys and then by the remaining columns, so the result is
    deterministic. Candidate rows with a null key are never accepted.
    ``taken`` maps a key column to a one-column DataFrame of values already
    present in the target table; candidates using any of them are skipped.
    """
    cols = candidates.columns
    rest = [c for c in cols if c not in order and c not in keys]
    undecided = candidates.where(reduce(and_, [F.col(k).isNotNull() for k in keys]))
    for key, values in (taken or {}).items():
        undecided = undecided.join(values.select(F.col(values.columns[0]).alias(key)),
                                   on=key, how="left_anti")
    # Only the first row of each exact key combination can ever be accepted: a
    # later copy shares every key with it and loses to it or to whatever beat it.
    # Reducing to that row is a map-side-combined aggregation, so a combination
    # repeated in a large share of the rows shrinks before any join.
    non_keys = [c for c in cols if c not in keys]
    first = F.min(F.struct(F.struct(*order, *rest).alias("_o"), *[F.col(c) for c in non_keys]))
    undecided = (undecided.groupBy(*keys).agg(first.alias("_r"))
                 .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in non_keys])
                 .withColumn(_ORD, F.struct(*order, *(k for k in keys if k not in order), *rest)))

    if len(keys) == 1:
        return undecided.select(*cols)

    # Every round accepts at least the globally first open row, so the loop ends.
    accepted: list[DataFrame] = []
    while True:
        contested = _contested(undecided, keys)
        decided = cut_lineage(_with_winners(undecided, contested, keys), "first-writer")
        winners = decided.where("_win")
        accepted.append(winners)
        undecided = decided.where("NOT _win")
        if undecided.isEmpty():
            break
        for key in keys:
            undecided = undecided.join(winners.where(F.col(f"_shared_{key}")).select(key), key, "left_anti")
        undecided = cut_lineage(undecided.select(*cols, _ORD), "first-writer")
        if undecided.isEmpty():
            break
    return reduce(DataFrame.unionByName, accepted).select(*cols)


def _contested(undecided: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys..., first): the first row's order for every key value that several rows share.

    Each row of the result has a value for one key and nulls for the others.
    """
    one_key = [F.struct(*[(F.col(k) if k == key else F.lit(None).cast(undecided.schema[k].dataType)).alias(k)
                          for k in keys]) for key in keys]
    values = undecided.select(F.explode(F.array(*one_key)).alias("_k"), _ORD).select("_k.*", _ORD)
    return cut_lineage(values.groupBy(*keys).agg(F.min(_ORD).alias("_first"), F.count(F.lit(1)).alias("_rows"))
                       .where("_rows > 1").drop("_rows"), "contested-keys")


def _with_winners(undecided: DataFrame, contested: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows marked ``_win`` if they come first wherever they share a key value."""
    for key in keys:
        first = contested.where(F.col(key).isNotNull()).select(key, F.col("_first").alias(f"_first_{key}"))
        undecided = undecided.join(first, key, "left")
    win = [F.coalesce(F.col(_ORD) == F.col(f"_first_{key}"), F.lit(True)) for key in keys]
    shared = [F.col(f"_first_{key}").isNotNull().alias(f"_shared_{key}") for key in keys]
    return undecided.withColumn("_win", reduce(and_, win)).select("*", *shared).drop(*(f"_first_{key}" for key in keys))
