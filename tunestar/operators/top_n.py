"""Top-n with a dense 1..n rank, without a global sort or an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], sort_key: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order``, numbered 1..n in ``rank_col``.

    ``orderBy().limit()`` runs as a per-partition top-n plus a merge of at most
    n rows per partition. The n survivors are then numbered by sorting an array
    of at most n structs (``sort_key`` must sort the same way as ``order`` using
    ascending struct comparison, e.g. a negated count), which keeps the rank
    step bounded by n.
    """
    cols = df.columns
    limited = df.orderBy(*order).limit(n)
    packed = limited.select(F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(sort_key)],
                                     *[F.col(c) for c in cols]).alias("_r"))
    ranked = packed.agg(F.sort_array(F.collect_list("_r")).alias("_all"))
    return (ranked.select(F.posexplode("_all").alias("_pos", "_r"))
            .select((F.col("_pos") + 1).cast("int").alias(rank_col), *[F.col(f"_r.{c}").alias(c) for c in cols]))
