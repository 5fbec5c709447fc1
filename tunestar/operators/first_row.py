"""Pick one row per group by an explicit order, as an aggregation.

``min_by`` over a struct runs as a partial (map-side) plus final aggregation, so
a group holding a large share of the rows never has to be sorted in one task,
unlike a window with ``row_number``. Struct comparison is field by field with
nulls first, which is the tie-break rule the loads document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                    values: Sequence[str], count_as: str | None = None,
                    last: bool = False) -> DataFrame:
    """One row per ``group``: ``values`` of its first row by ``order``.

    ``last=True`` takes the last row instead. ``count_as`` adds the group size.
    """
    pick = F.max_by if last else F.min_by
    aggs = [pick(F.struct(*values), F.struct(*_cols(order))).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*group).agg(*aggs)
    return out.select(*group, *[F.col(f"_row.{v}").alias(v) for v in values],
                      *([count_as] if count_as else []))
