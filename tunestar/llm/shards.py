"""Shards of near-equal bytes from a k-d tree over document metadata.

A node of the tree holds a number of shards and is cut at the weighted median (or the
weighted quantile, for an odd number) along its widest dimension: source, language or
text length. The cut is found by distributed histograms that zoom in on it; the driver
only sees one step of the histogram for each node, so its work grows with the number of
shards and not with the documents.

Documents with equal values are told apart by a hash of the text. Copies of a text share
the smallest source and language among them and stay together: where a cut would fall on
many copies, all of them go to one side, and the cut moves to make up for their bytes.
Only copies that fit on neither side are divided, by a hash of the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.frames import numbered
from tunestar.session import cut_lineage

DIMENSIONS = ("by_source", "by_language", "by_length")
#: Bits of a sort key: the value, a hash of the text, a hash of the id.
VALUE_BITS, TEXT_BITS, ID_BITS = 14, 28, 20
STEP_BITS = 14
KEY_BITS = VALUE_BITS + TEXT_BITS + ID_BITS
#: A cut is good when what is left undecided is this share of a shard.
TOLERANCE = 0.002
#: A cut may move to the nearer end of a group of copies up to this share of a shard.
SMALL_GROUP = 0.02
OVERHEAD_BYTES = 16
SLOT_ROWS = 50_000
#: Size of a shard where no number of shards is given.
TARGET_BYTES = 256 << 20


def _with_ranks(rows: DataFrame) -> DataFrame:
    """Sources and languages as their places in the order of whole names, null first."""
    names = {"by_source": "_source", "by_language": "_language"}
    pairs = [F.struct(F.lit(d).alias("kind"), F.col(n).alias("name")) for d, n in names.items()]
    ranks = numbered(rows.select(F.explode(F.array(*pairs)).alias("pair")).select("pair.*").distinct(),
                     [F.col("kind"), F.col("name")], "rank")
    for d, n in names.items():
        own = ranks.where(F.col("kind") == d).select(F.col("name").alias("_name"), F.col("rank").alias(d))
        rows = rows.join(own, F.col(n).eqNullSafe(F.col("_name"))).drop(n, "_name")
    return rows


def _keyed(documents: DataFrame) -> DataFrame:
    """Document size and one sort key for each dimension, from 0 to 2**KEY_BITS."""
    text = F.coalesce("text", F.lit(""))
    rows = cut_lineage(documents.select(
        "doc_id", (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_text"),
        F.col("source").cast("string").alias("_source"), F.col("lang").cast("string").alias("_language")), "sizes")
    rows = cut_lineage(_with_ranks(rows).withColumn("by_length", F.log2("size")), "ranks")
    ends = rows.agg(*[f(d).alias(f"{n}_{d}") for d in DIMENSIONS for n, f in (("low", F.min), ("high", F.max))]).first()
    # Written first, so that Spark can split the join where one text has very many copies.
    first = cut_lineage(rows.groupBy("_text").agg(*[f(d).alias(f"{n}_{d}") for d in DIMENSIONS[:2]
                                                    for n, f in (("low", F.min), ("high", F.max))])
                        .where("low_by_source < high_by_source OR low_by_language < high_by_language")
                        .select("_text", "low_by_source", "low_by_language"), "texts")
    rows = rows.join(first, "_text", "left")
    tie = (F.shiftleft(F.pmod("_text", F.lit(1 << TEXT_BITS)), ID_BITS)
           + F.pmod(F.xxhash64("doc_id"), F.lit(1 << ID_BITS)))
    keys = []
    for d in DIMENSIONS:
        low, high = ends[f"low_{d}"] or 0, ends[f"high_{d}"] or 0
        own = F.coalesce(f"low_{d}", d) if d in DIMENSIONS[:2] else F.col(d)
        value = ((own - low) / max(high - low, 1e-9) * ((1 << VALUE_BITS) - 1)).cast("long")
        keys.append((F.shiftleft(value, TEXT_BITS + ID_BITS) + tie).alias(d))
    return cut_lineage(rows.select("doc_id", "size", "text_crc32", *keys), "keys")


def _key() -> Column:
    """A row's key in the dimension of its node."""
    return F.element_at(F.array(*DIMENSIONS), F.col("dimension"))


def _joined(rows: DataFrame, table: list[tuple], schema: str, how: str = "inner", on: tuple[str, ...] = ("node",)) -> DataFrame:
    """``rows`` with a small table that has a few rows for each node of the tree."""
    return rows.join(F.broadcast(rows.sparkSession.createDataFrame(table, schema)), list(on), how)


class _Cut:
    """The search for the key that leaves ``left`` bytes of a node below it and ``right`` above."""

    def __init__(self, dimension: int, left: float, right: float, shard: float):
        self.dimension, self.room, self.shard = dimension, [left, right], shard
        self.key: int | None = None
        self.whole: dict[int, int] = {}  # side of each group of copies that is placed as one
        self._start()

    def _start(self) -> None:
        self.low, self.bits, self.wanted = 0, KEY_BITS, self.room[0]

    @property
    def step(self) -> int:
        return max(self.bits - STEP_BITS, 0)

    def narrow(self, place: int, before: float, size: float, rows: int) -> None:
        """Settle on an end of the step that holds the wanted byte, or look into that step."""
        start, bits = self.low + (place << self.step), self.step
        copies = bits == ID_BITS
        if bits == 0 or rows == 1 or size <= self.shard * (SMALL_GROUP if copies else TOLERANCE):
            self.key = start if self.wanted - before < before + size - self.wanted else start + (1 << bits)
        elif copies and size <= max(self.room):
            side = self.room.index(max(self.room))
            self.whole[start >> ID_BITS] = side
            self.room[side] -= size
            self._start()
        else:
            self.low, self.bits, self.wanted = start, bits, self.wanted - before


def _find(rows: DataFrame, cuts: dict[int, _Cut]) -> None:
    """Search all nodes of a level at once."""
    while open_ := {n: c for n, c in cuts.items() if c.key is None}:
        keyed = _joined(rows.select("node", "size", *DIMENSIONS),
                        [(n, c.dimension, c.low, c.low + (1 << c.bits) - 1, c.step, float(c.wanted)) for n, c in open_.items()],
                        "node long, dimension int, low long, high long, step int, wanted double").withColumn("key", _key())
        keyed = keyed.where(F.col("key").between(F.col("low"), F.col("high")))
        if whole := [(n, g) for n, c in open_.items() for g in c.whole]:
            keyed = _joined(keyed.withColumn("copies", F.shiftright("key", ID_BITS)), whole, "node long, copies long",
                            "left_anti", ("node", "copies"))
        steps = (keyed.groupBy("node", "wanted", F.expr("shiftright(key - low, step)").alias("place"))
                 .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")))
        in_order, node = Window.partitionBy("node").orderBy("place"), Window.partitionBy("node")
        reached = (steps.withColumn("upto", F.sum("size").over(in_order)).withColumn("last", F.max("place").over(node))
                   .where("upto >= wanted OR place = last")
                   .groupBy("node").agg(F.min(F.struct("place", "upto", "size", "rows")).alias("step")))
        found = {r["node"]: r["step"] for r in reached.collect()}
        for n, cut in open_.items():
            if n in found:
                at = found[n]
                cut.narrow(at["place"], at["upto"] - at["size"], at["size"], at["rows"])
            else:
                cut.key = cut.low  # every document left belongs to a group placed as one


def _placed(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with their shard, by cutting all nodes of a level at once."""
    rows = rows.withColumn("node", F.lit(0).cast("long"))
    held = {0: (0, shards)}  # the first shard of a node and its number of shards
    while any(n > 1 for _, n in held.values()):
        seen = rows.groupBy("node").agg(F.sum("size").alias("size"), *[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS])
        cuts = {}
        for r in seen.collect():
            n = held[r["node"]][1]
            if n > 1:
                widest = max(range(len(DIMENSIONS)), key=lambda i: r[DIMENSIONS[i]])
                left = r["size"] * (n // 2) / n
                cuts[r["node"]] = _Cut(widest + 1, left, r["size"] - left, r["size"] / n)
        if not cuts:
            break
        _find(rows, cuts)
        sided = _joined(rows, [(n, c.dimension, c.key) for n, c in cuts.items()], "node long, dimension int, cut long", "left")
        side = (_key() >= F.col("cut")).cast("int")
        if whole := [(n, g, s) for n, c in cuts.items() for g, s in c.whole.items()]:
            sided = _joined(sided.withColumn("copies", F.shiftright(_key(), ID_BITS)), whole,
                            "node long, copies long, side int", "left", ("node", "copies"))
            side = F.coalesce("side", side)
        # A finished node moves down too, as the left child of itself.
        rows = cut_lineage(sided.select("doc_id", "size", "text_crc32", *DIMENSIONS,
                                        (F.col("node") * 2 + 1 + F.coalesce(side, F.lit(0))).alias("node")), "shards")
        below = {}
        for k, (first, n) in held.items():
            below[2 * k + 1] = (first, max(n // 2, 1))
            if n > 1:
                below[2 * k + 2] = (first + n // 2, n - n // 2)
        held = below
    return _joined(rows, [(k, first) for k, (first, _) in held.items()], "node long, shard int")


def shard_documents(documents: DataFrame, shards: int | None = None, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document.

    ``size`` is the UTF-8 length of the text and 16 bytes for the record; shards hold
    near-equal bytes. Without a number of ``shards`` there are as many as it takes for
    none to hold much more than ``target_bytes``. ``slot`` numbers the documents of a shard from 0 without gaps. A
    null text counts as empty; null sources and languages come first; further columns
    are ignored; an empty table gives an empty result.
    """
    keyed = _keyed(documents)
    if shards is None:
        shards = max(1, -(-(keyed.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    placed = _placed(keyed, shards).select("doc_id", "size", "text_crc32", "shard")
    rows = placed.count()
    # Slots are numbered in even parts of a shard, each after those before it.
    part = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(rows // (shards * SLOT_ROWS) + 8))
    placed = placed.withColumn("_part", part)
    sizes = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("doc_id"))
    return (placed.withColumn("_within", within).join(starts, ["shard", "_part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_start") + F.col("_within") - 1).alias("slot")))
