"""Mend stored tables that were appended to without enforcing the declared rules."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.first_writer import first_writer_wins
from tunestar.plans.audit import VALUE_RULES
from tunestar.schemas import TABLES
from tunestar.session import cut_lineage


def repair_warehouse(tables: Mapping[str, DataFrame], database: str, fact_id: str = "songplay_id",
                     loaded_at: str = "loaded_at") -> DataFrame:
    """Write mended copies of the five ``tables`` to ``database`` and count what became of each load's rows.

    Parents come first, since a child may only point at rows that were kept. A table's rows
    are taken in the order of ``loaded_at`` and then of their other columns. A row is
    *rejected* if it breaks a value rule or points at a missing parent, and *skipped* if an
    earlier kept row has one of its unique values. Kept rows are unchanged, except that a user
    takes the level of their last row that was not rejected. Rejected rows go to
    ``rejected_<table>`` beside the copies. The given tables are only read.

    Returns (table_name, loaded_at, rows_read, rows_kept, rows_skipped, rows_rejected).
    """
    found = []
    kept: dict[str, DataFrame] = {}
    for spec in TABLES:
        df = tables[spec.name]
        spark = df.sparkSession
        order = [loaded_at, *(c for c in df.columns if c != loaded_at)]
        stored = lambda column: fact_id if column == "songplay_id" else column
        # Repeated rows share their fate but for the first, so one of each and a count will do.
        rows = df.groupBy(*order).agg(F.count(F.lit(1)).alias("_copies"))
        bad = [F.col(stored(c)).isNull() for c in spec.not_null]
        bad += [~F.expr(rule) for rule in VALUE_RULES.get(spec.name, {}).values()]
        for column, parent, parent_column in spec.foreign_keys:
            known = kept[parent].select(F.col(parent_column).alias(column))
            missing = cut_lineage(df.where(F.col(column).isNotNull()).select(column).distinct()
                                  .join(known, column, "left_anti").withColumn(f"_no_{column}", F.lit(True)), "missing-parents")
            rows = rows.join(missing, column, "left")
            bad.append(F.col(f"_no_{column}"))
        broken = reduce(lambda a, b: a | b, (F.coalesce(test, F.lit(False)) for test in bad))
        rows = cut_lineage(rows.withColumn("_broken", broken).select(*order, "_copies", "_broken"), "judged-rows")
        sound = rows.where("NOT _broken").select(*order)
        keys = [stored(key[0]) for key in (spec.primary_key, *spec.unique)]
        winners = first_writer_wins(sound, keys, order)
        if spec.name == "users":
            last = sound.groupBy("user_id").agg(F.max_by("level", F.struct(*order)).alias("level"))
            winners = winners.drop("level").join(last, "user_id")
        winners.select(*df.columns).write.mode("overwrite").saveAsTable(f"{database}.{spec.name}", format="parquet")
        copies = F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))
        (rows.where("_broken").select(*df.columns, copies.alias("_")).drop("_")
         .write.mode("overwrite").saveAsTable(f"{database}.rejected_{spec.name}", format="parquet"))
        kept[spec.name] = spark.table(f"{database}.{spec.name}")

        count = lambda rows, read, keep, reject: rows.select(loaded_at, read.alias("read"), keep.alias("kept"), reject.alias("rejected"))
        copies, one, none = F.col("_copies"), F.lit(1).cast("long"), F.lit(0).cast("long")
        fates = (count(rows, copies, none, F.when(F.col("_broken"), copies).otherwise(none))
                 .unionByName(count(kept[spec.name], none, one, none)))
        found.append(fates.groupBy(loaded_at).agg(*(F.sum(c).alias(c) for c in ("read", "kept", "rejected")))
                     .select(F.lit(spec.name).alias("table_name"), loaded_at, F.col("read").alias("rows_read"),
                             F.col("kept").alias("rows_kept"), (F.col("read") - F.col("kept") - F.col("rejected")).alias("rows_skipped"),
                             F.col("rejected").alias("rows_rejected")))
    return reduce(DataFrame.unionByName, found)
