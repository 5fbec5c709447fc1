"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Gapless positions from 0 in the given order, without one task seeing all rows.

    Rows are range-partitioned and written; each partition numbers its own rows and
    adds the number of rows before it.
    """
    parts = cut_lineage(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "order")
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (parts.withColumn("_within", within).join(offsets, "_part")
            .withColumn(name, F.col("_before") + F.col("_within") - 1)
            .drop("_part", "_rows", "_before", "_within"))


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str], rows: int) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches into frames of about ``rows`` rows that never split a key."""
    held = pd.DataFrame()
    for batch in batches:
        held = pd.concat([held, batch], ignore_index=True) if len(held) else batch.reset_index(drop=True)
        changed = (held[keys] != held[keys].shift()).any(axis=1).to_numpy()
        starts = changed.nonzero()[0]
        done = 0
        for start, end in zip(starts, starts[1:]):
            if end - done >= rows:
                cut = start if start > done and end - done > 2 * rows else end
                yield held.iloc[done:cut]
                done = cut
        held = held.iloc[done:].reset_index(drop=True)
    if len(held):
        yield held
