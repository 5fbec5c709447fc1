"""Describe the warehouse tables by name, column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.schemas import TABLES


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """(table_name, column_name, position, data_type, rows, nulls, distinct_values) of the five tables of ``database``.

    Each column is scanned alone and grouped by value, so rows with a frequent value are
    counted before they are shuffled.
    """
    found = []
    for spec in TABLES:
        table = spark.table(f"{database}.{spec.name}")
        for position, field in enumerate(table.schema, 1):
            values = table.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            found.append(values.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                F.count("value").alias("distinct_values"),
            ).select(F.lit(spec.name).alias("table_name"), F.lit(field.name).alias("column_name"),
                     F.lit(position).alias("position"), F.lit(field.dataType.simpleString()).alias("data_type"),
                     "rows", "nulls", "distinct_values"))
    return reduce(DataFrame.unionByName, found)
