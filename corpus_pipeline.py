"""Prepare a text corpus for training: filter, de-duplicate, decontaminate, mix and shard.

Every stage takes (spark, docs, folder), where ``docs`` holds the columns of the documents
table, and returns what it keeps; the next stage reads that from Parquet. ``folder`` holds
the tables that stages need besides, such as the quality labels and the benchmark.

Every row counts as a document of its own, also where rows share a doc_id or have none.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.llm.decontamination import without_leaks
from tunestar.llm.near_duplicates import near_duplicates
from tunestar.llm.quality import good_documents
from tunestar.llm.shards import shard_documents
from tunestar.llm.source_mix import mixed_documents
from tunestar.session import cut_lineage

_GIVEN = "_given_id"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their row for doc_id.

    It tells the file and the place in it, so it stays the same however often the files are
    read and by whom. Documents that don't come from Parquet files are written to some first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = cut_lineage(docs, "rows")
    named = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    # One row per file, so small enough to number in one task and to send to every executor.
    files = cut_lineage(named.select("_file").distinct()
                        .select("_file", F.row_number().over(Window.orderBy("_file")).cast("long").alias("_number")), "files")
    return (named.withColumnRenamed("doc_id", _GIVEN).join(F.broadcast(files), "_file")
            .withColumn("doc_id", F.shiftleft("_number", 40) + F.col("_place")).drop("_file", "_number", "_place"))


def _restored(rows: DataFrame, *columns: str) -> DataFrame:
    """Numbered rows with ``columns`` and the doc_id they came with."""
    return rows.drop("doc_id").withColumnRenamed(_GIVEN, "doc_id").select(*columns)


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    rows = _numbered(docs)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(F.col("doc_id").alias(_GIVEN), "quality")
    known = rows.select(_GIVEN, "doc_id").join(labels, _GIVEN).select("doc_id", "quality")
    return _restored(good_documents(rows, known), *docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates, and of every repeated row."""
    rows = _numbered(docs)
    kept = near_duplicates(rows).where("kept").select("doc_id")
    return _restored(rows.join(kept, "doc_id", "left_semi"), *docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _restored(without_leaks(_numbered(docs), spark.read.parquet(f"{folder}/benchmark.parquet")), *docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, text included, with its shard and its slot there; repeated ones have a slot each."""
    rows = _numbered(docs)
    places = shard_documents(rows).select("doc_id", "shard", "slot")
    return _restored(rows.join(places, "doc_id"), *docs.columns, "shard", "slot")


STAGES = [
    ("quality filter", filter_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
