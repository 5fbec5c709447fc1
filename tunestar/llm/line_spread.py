"""Remove lines that many sites share.

Boilerplate such as menus and notices recurs across sites. Every line is hashed; a
HyperLogLog sketch per line hash counts the distinct sites that hold it and merges by
aggregation, so a line found everywhere costs no more than one found twice. Where the
estimate is too near the threshold to decide, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.session import cut_lineage

LEAST_SITES = 10
SKETCH_BITS = 10
#: Estimates off by more than this share of the threshold decide; four standard errors.
MARGIN = 4 * 1.04 / (1 << SKETCH_BITS) ** 0.5


#: What is cut off both ends of a line before it is compared, the CR of a CRLF included.
BLANKS = " \t\r\f\v\u00a0\ufeff"


def _text_key() -> list[Column]:
    """128 bits that tell texts apart."""
    return [F.xxhash64("text").alias("text_a"), F.xxhash64(F.lit(1), "text").alias("text_b")]


def _text_lines(documents: DataFrame, site: str) -> DataFrame:
    """(text_a, text_b, site, at, line): every non-blank line as its place in the text and a hash."""
    bare = F.trim("line", F.lit(BLANKS))
    return (documents.select(*_text_key(), F.col(site).alias("site"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .where(bare != "").select("text_a", "text_b", "site", "at", F.xxhash64(bare).alias("line")))


def shared_lines(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """(line, sites) of the lines in ``lines`` (site, line) that ``least_sites`` sites or more hold.

    ``sites`` is exact near the threshold and an estimate above it; a null site does not count.
    """
    spread = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"))
    likely = cut_lineage(spread.select("line", F.hll_sketch_estimate("sketch").alias("sites"))
                         .where(F.col("sites") >= least_sites * (1 - MARGIN)), "lines")
    near = likely.where(F.col("sites") <= least_sites * (1 + MARGIN)).select("line")
    counted = (lines.join(near, "line").select("line", "site").distinct()
               .groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= least_sites))
    return likely.where(F.col("sites") > least_sites * (1 + MARGIN)).unionByName(counted)


def remove_shared_lines(documents: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """(doc_id, text, lines_removed) of every document, without the lines many sites share.

    Lines are compared without outer blanks, tabs and carriage returns; blank lines stay. A
    null text stays null; the lines of a document without a site go if enough other sites hold
    them. What goes depends on the text alone, so rows with a null or repeated doc_id are
    treated like all others. Further columns are ignored; an empty table gives an empty result.
    """
    lines = cut_lineage(_text_lines(documents, site), "lines")
    # Written first, so that Spark can split the join where one text has very many copies.
    shared = cut_lineage(lines.join(shared_lines(lines, least_sites).select("line"), "line").groupBy("text_a", "text_b")
                         .agg(F.sort_array(F.collect_set("at")).alias("gone")), "shared")
    both = (documents.select("doc_id", "text", *_text_key()).join(shared, ["text_a", "text_b"], "left")
            .withColumn("lines", F.when(F.col("gone").isNotNull(), F.split("text", "\n"))))
    # The lines between each two that go, so that the work does not grow with their number times the lines.
    ends = F.concat(F.array(F.lit(-1)), "gone", F.array(F.size("lines")))
    runs = F.zip_with(F.slice(ends, 1, F.size("gone") + 1), F.slice(ends, 2, F.size("gone") + 1),
                      lambda before, after: F.slice("lines", before + 2, after - before - 1))
    return both.select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(runs), "\n")).alias("text"),
                       F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))
