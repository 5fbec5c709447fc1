"""Tell rows with copies, in the same table or a stored one, from the others without moving all of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import cut_lineage

_DIGEST = "_key_digest"


def split_repeated(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``keys`` no other row shares, and all others.

    Only an 8-byte digest of each key is shuffled. Digests that occur again are written out, so
    their size is known and the rows stay where they are as long as few are repeated. Two keys
    with one digest put their rows among the others, which must therefore be compared in full.
    """
    marked = rows.withColumn(_DIGEST, F.xxhash64(*keys))
    again = cut_lineage(marked.groupBy(_DIGEST).agg(F.count(F.lit(1)).alias("_rows"))
                        .where("_rows > 1").select(_DIGEST), "repeated-keys")
    return tuple(marked.join(again, _DIGEST, how).drop(_DIGEST) for how in ("left_anti", "left_semi"))


def without_stored(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """``rows`` whose UUID ``key`` is not in ``stored``.

    The ids are compared alone, in their 16-byte form. Whichever are fewer, new or stored ones,
    then pick the rows, so a batch that is all new or all loaded before stays where it is.
    """
    short = F.unhex(F.replace(F.col(key), F.lit("-"), F.lit(""))).alias("_id")
    known = stored.select(short, F.lit(True).alias("_known"))
    compared = cut_lineage(rows.select(short).join(known, "_id", "left"), "compared-ids")
    old, new = compared.where("_known"), compared.where("_known IS NULL")
    few, how = (old, "left_anti") if old.count() < new.count() else (new, "left_semi")
    return rows.withColumn("_id", short).join(cut_lineage(few.select("_id"), "picked-ids"), "_id", how).drop("_id")
