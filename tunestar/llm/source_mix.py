"""Mix sources to target weights by repeating and thinning documents.

A source's target share gives its repetition rate. Every document is emitted
floor(rate) times, plus once more with the probability of the rest, drawn from a hash of
its id: reruns agree. Of a few dozen hash seeds each source uses the one whose draw lands
nearest its target, so small sources do not miss it by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.frames import count_words, numbered
from tunestar.session import cut_lineage

MOST_REPEATS = 3
SEEDS = 32


def _drawn(rate: Column, seed: Column | int) -> Column:
    """Copies of a document: the whole part of the rate and a draw for the rest."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    draw = F.pmod(F.xxhash64("doc_id", seed), F.lit(1 << 40)) / float(1 << 40)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def source_targets(sizes: DataFrame, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on again, and share the
    total size by weight. A target stops at ``most_repeats`` times its source's size and
    the excess goes to the others by weight, until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = numbered(totals, [F.col("source").isNull(), F.col("source")], "_rank")
    state = cut_lineage(ranked.select("source", "source_size", (F.col("_rank") % 3 + 1).alias("weight"),
                                      F.lit(False).alias("full")), "sources")
    limit = F.lit(float(most_repeats)) * F.col("source_size")
    full = -1
    while True:
        free = F.when(~F.col("full"), F.col("weight"))
        total, capped, weights, now = state.agg(
            F.sum("source_size"), F.sum(F.when(F.col("full"), limit)), F.sum(free), F.count_if("full")).first()
        unit = ((total or 0) - (capped or 0.0)) / weights if weights else 0.0
        target = F.when(F.col("full"), limit).otherwise(F.col("weight") * F.lit(float(unit)))
        if now == full:
            return state.select("source", "source_size", target.alias("target"))
        full = now
        # A source once full stays full, since the others' share only grows.
        state = cut_lineage(state.withColumn("full", F.col("full") | (target > limit)), "sources")


def mix_sources(documents: DataFrame, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) of every document.

    ``size`` is the number of words and ``copies`` how often the mix takes the document,
    0 to ``most_repeats`` rounded up. Null texts have size 0; null sources form one
    source; further columns are ignored; an empty table gives an empty result.
    """
    sized = cut_lineage(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")), "sizes")
    targets = cut_lineage(source_targets(sized, most_repeats), "targets")
    rated = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                               .otherwise(F.lit(1.0)))
    same = lambda a, b: F.expr(f"{a}.source <=> {b}.source")
    both = sized.alias("d").join(rated.alias("t"), same("d", "t")).select("d.*", "source_size", "target", "rate")
    draws = [F.sum(F.col("size") * _drawn(F.col("rate"), seed)).alias(f"s{seed}") for seed in range(SEEDS)]
    misses = F.array(*[F.struct(F.abs(F.col(f"s{i}") - F.col("target")).alias("miss"), F.lit(i).alias("seed"))
                       for i in range(SEEDS)])
    seeds = cut_lineage(both.groupBy("source", "source_size", "target", "rate").agg(*draws)
                        .select("source", "source_size", "target", "rate",
                                F.array_min(misses)["seed"].alias("seed")), "seeds")
    return (sized.alias("d").join(seeds.alias("t"), same("d", "t"))
            .select("doc_id", "d.source", "size", "source_size", "target", _drawn(F.col("rate"), F.col("seed")).alias("copies")))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns.

    Rows that repeat a doc_id are taken equally often; rows without one are left out.
    """
    copies = mix_sources(documents).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    row = F.struct(*[documents[c] for c in documents.columns])
    return (documents.join(copies, documents["doc_id"] == copies["doc_id"])
            .select(F.explode(F.array_repeat(row, copies["copies"])).alias("row")).select("row.*"))
