"""Runnable jobs over a folder of corpus tables: (spark, folder) -> DataFrame.

The folder holds ``documents.parquet`` (doc_id, text, lang, source), ``benchmark.parquet``
(item_id, text), ``labels.parquet`` (doc_id, quality), ``pages.parquet`` (page_id, url,
html) and ``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.decontamination import find_leaks
from tunestar.llm.fill_middle import fill_in_middle, restored
from tunestar.llm.language_mix import held_out, language_mixtures
from tunestar.llm.lexical_search import search_documents
from tunestar.llm.licenses import scan_licenses
from tunestar.llm.line_spread import remove_shared_lines
from tunestar.llm.near_duplicates import near_duplicates
from tunestar.llm.packing import pack_documents
from tunestar.llm.page_text import extract_pages
from tunestar.llm.quality import quality_scores
from tunestar.llm.shards import shard_documents
from tunestar.llm.source_mix import mix_sources
from tunestar.llm.vector_duplicates import vector_duplicates


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, exact or edited."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language mixture of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, folder, "documents")
    kept_out = held_out(5, 0)
    return (language_mixtures(documents, documents.where(~kept_out))
            .select("doc_id", kept_out.alias("held_out"), "lang_pred", "score", "mixture"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of near-equal bytes."""
    return shard_documents(_table(spark, folder, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(_table(spark, folder, "pages"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-equal embeddings."""
    return vector_duplicates(_table(spark, folder, "embeddings"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents and the one kept of each."""
    return near_duplicates(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix to target weights takes from every document."""
    return mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    return remove_shared_lines(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    kept_out = held_out(3, 1)
    scores = quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~kept_out))
    return scores.select("doc_id", kept_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name."""
    return scan_licenses(_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Form and cuts of every document's fill-in-the-middle text, with digests of it and of the text it restores."""
    return fill_in_middle(_table(spark, folder, "documents")).select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
