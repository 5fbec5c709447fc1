"""Near-duplicate documents by MinHash with odd sketches.

Every document is a set of five-word shingles. 128 MinHash samples are cut into 32
bands of 4; documents sharing a band are candidates (two sets of similarity 0.75 share
none with probability 5e-6). The same samples are folded into a 512-bit odd sketch:
each sample flips one bit, so the exclusive or of two sketches counts the samples that
differ and estimates high similarities closely (Mitzenmacher, Pagh and Pham, 2014).
A second odd sketch, of the full set, bounds how many shingles two sets do not share. Pairs
near enough by both are confirmed on the full sets. A pair that shares several bands counts
in the first, told by 32 bits of every band's key (chance equality hides one pair in 1e8).

Only links between different components need confirming. Each round a document offers
its nearest partners outside its component; confirmed links merge components, buckets
left with one component or with all partners offered drop out, and the offers widen
until no partner was held back.
Identical sets are collapsed first, so a huge group of copies is one candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.components import components
from tunestar.llm.frames import whole_groups
from tunestar.llm.words import mixed, shingle_set
from tunestar.session import cut_lineage

SIMILARITY_PERCENT = 75
SAMPLES, BANDS, SKETCH_BITS, SET_BITS = 128, 32, 512, 1024
#: Sketch distance up to which a pair is confirmed on its full sets: an estimate of 0.55,
#: five standard deviations below a true similarity of 0.75.
LOWEST_ESTIMATE = 0.55
MOST_FLIPPED = int(SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - LOWEST_ESTIMATE) / SKETCH_BITS)))
#: Rows compared with each other in one tile; larger buckets are cut into tiles, whose number
#: of rows grows with the number of slices. Distances are taken for a strip of rows at a time.
TILE_ROWS, PACKED_ROWS, STRIP_ROWS = 4096, 192, 256
#: The first round only looks for near partners, so smaller parts of a bucket will do.
FIRST_ROWS = 1024

_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(0, 2**31, (SAMPLES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _RANDOM.integers(0, 2**32, (SAMPLES, 1), dtype=np.uint32)
_POSITIONS = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)
_BAND_STEPS = _RANDOM.integers(1, 2**63, SAMPLES // BANDS, dtype=np.uint64) | np.uint64(1)


def min_samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest of every hash function's values over a non-empty shingle set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(SAMPLES, 2**32 - 1, dtype=np.uint32)
    for i in range(0, len(low), 512):
        np.minimum(best, ((low[i:i + 512] ^ _MASKS) * _FACTORS).min(axis=1), out=best)
    return best


def band_keys(samples: np.ndarray) -> np.ndarray:
    rows = samples.astype(np.uint64).reshape(BANDS, -1)
    return mixed((rows * _BAND_STEPS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def odd_sketch(values: np.ndarray, bits: int) -> bytes:
    """Parity of the number of values that fall on each bit."""
    return np.packbits(np.bincount((values % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def may_be_similar(sizes_a: np.ndarray, sizes_b: np.ndarray, flipped: np.ndarray) -> np.ndarray:
    """Whether set sketches that differ in ``flipped`` bits can belong to similar sets.

    Similar sets differ in few enough shingles; five standard deviations are allowed for
    shingles that meet on one bit.
    """
    p = SIMILARITY_PERCENT / 100
    apart = (sizes_a + sizes_b) * (1 - p) / (1 + p)
    rest = np.exp(-2 * apart / SET_BITS)
    spread = np.sqrt(np.maximum(SET_BITS * (1 - rest**2) / 4 - apart * rest**2, 0))
    within = flipped <= SET_BITS / 2 * (1 - rest) + 5 * spread + 1
    return within & (np.minimum(sizes_a, sizes_b) >= p * np.maximum(sizes_a, sizes_b))


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            s = shingle_set(text)
            if len(s):
                m = min_samples(s)
                both = s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)
                rows.append((doc_id, len(s), *(int(x.view(np.int64)) for x in both), band_keys(m),
                             odd_sketch(mixed(m + _POSITIONS), SKETCH_BITS) + odd_sketch(s, SET_BITS)
                             + band_keys(m).astype(np.uint32).tobytes()))
            else:
                rows.append((doc_id, 0, None, None, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"]).astype(
            {"set_a": "Int64", "set_b": "Int64"})


def signatures(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands, sketch) of every document's shingle set."""
    return documents.select("doc_id", "text").mapInPandas(
        _signatures, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary")


def nearest_outside(rows: pd.DataFrame, offer: int, once: bool) -> pd.DataFrame:
    """Pairs (bucket, a, b, flipped, more) of near sketches in one tile with different components.

    Every row offers its ``offer`` nearest partners; ``more`` marks buckets in which rows
    had others. Rows of one part do not meet. With ``once``, a pair that two rows offer, or
    that shares several bands, comes once: in the bucket of its first shared band.
    """
    keys = pd.factorize(pd.MultiIndex.from_frame(rows[["bucket", "tile"]]))[0]
    ids, buckets, sizes, labels, parts = (rows[c].to_numpy() for c in ("id", "bucket", "size", "component", "part"))
    whole = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
    samples, sets, bands = np.split(whole, [SKETCH_BITS // 8, (SKETCH_BITS + SET_BITS) // 8], axis=1)
    signs = np.unpackbits(samples, axis=1).astype(np.float32) * 2 - 1
    sets, bands = np.ascontiguousarray(sets).view(np.uint64), np.ascontiguousarray(bands).view(np.uint32)
    offers = []
    for start in range(0, len(rows), STRIP_ROWS):
        strip = slice(start, start + STRIP_ROWS)
        near = (SKETCH_BITS - signs[strip] @ signs.T) / 2 <= MOST_FLIPPED
        near &= keys[strip, None] == keys
        for apart in (labels, parts):
            near &= apart[strip, None] != apart
        i, j = np.nonzero(near)
        i += start
        flipped = np.bitwise_count(sets[i] ^ sets[j]).sum(axis=1, dtype=np.int32)
        fit = may_be_similar(sizes[i], sizes[j], flipped)
        i, j, flipped = i[fit], j[fit], flipped[fit]
        if once:
            shared = (bands[i] == bands[j]).argmax(axis=1)
            here = bands[i, shared] == buckets[i].astype(np.uint32)
            i, j, flipped = i[here], j[here], flipped[here]
        order = np.lexsort((flipped, i))
        i, j, flipped = i[order], j[order], flipped[order]
        first = np.searchsorted(i, i)
        kept, more = np.arange(len(i)) - first < offer, np.searchsorted(i, i, side="right") - first > offer
        offers.append((i[kept], j[kept], flipped[kept], more[kept]))
    i, j, flipped, more = map(np.concatenate, zip(*offers))
    more = np.isin(buckets[i], buckets[i[more]])
    if once:
        _, one = np.unique(np.minimum(i, j) * len(rows) + np.maximum(i, j), return_index=True)
        i, j, flipped, more = i[one], j[one], flipped[one], more[one]
    return pd.DataFrame({"bucket": buckets[i], "a": ids[i], "b": ids[j], "flipped": flipped, "more": more})


def _offers(offer: int, once: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["bucket", "tile"], PACKED_ROWS):
            yield nearest_outside(rows, offer, once)
    return run


def _confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the pairs whose full shingle sets are similar enough."""
    for batch in batches:
        same, last, left = [], None, None
        for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
            if a != last:
                last, left = a, shingle_set(text_a)
            right = shingle_set(text_b)
            shared = len(np.intersect1d(left, right, assume_unique=True))
            same.append(100 * shared >= SIMILARITY_PERCENT * (len(left) + len(right) - shared))
        yield batch.loc[same, ["a", "b"]]


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    side = lambda end: texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(_confirm, "a long, b long")


def _labelled(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Bucket rows with their current component and the largest component of their bucket.

    Buckets that hold only one component are left out.
    """
    now = buckets.drop("members").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = now.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("rows"))
    open_ = (parts.groupBy("bucket").agg(F.count(F.lit(1)).alias("parts"), F.sum("rows").alias("members"),
                                         F.max(F.struct("rows", "component")).alias("main"))
             .where("parts > 1").drop("parts"))
    return now.join(open_, "bucket")


def _in_tiles(rows: DataFrame) -> DataFrame:
    return (rows.select("bucket", "tile", "part", "id", "component", "size", "sketch").repartition("bucket", "tile")
            .sortWithinPartitions("bucket", "tile"))


def _first_tiles(buckets: DataFrame) -> DataFrame:
    """Large buckets cut into slices, each a tile of its own."""
    slices = F.when(F.col("members") > FIRST_ROWS, F.ceil(F.col("members") * 2 / FIRST_ROWS)).otherwise(1)
    return _in_tiles(buckets.withColumn("component", F.col("id")).withColumn("part", F.col("id"))
                     .withColumn("tile", F.pmod(F.xxhash64("id", "bucket"), slices).cast("int")))


def _all_tiles(rows: DataFrame) -> DataFrame:
    """Large buckets cut into slices, with a tile for every two slices that can hold a new link.

    The largest component of a bucket has slices of its own. Its rows need not meet each
    other, only the rest of the bucket, so a huge group that is already joined is copied
    no more often than the rest has slices.
    """
    slices = lambda n: F.ceil(n * 2 / TILE_ROWS).cast("int")
    large, in_main = F.col("members") > TILE_ROWS, F.col("component") == F.col("main.component")
    cut = (rows.withColumn("_rest", F.when(large, slices(F.col("members") - F.col("main.rows"))).otherwise(1))
           .withColumn("_main", F.when(large, slices(F.col("main.rows"))).otherwise(0)))
    dealt = F.xxhash64("id", "bucket")
    own = F.when(large & in_main, F.col("_rest") + F.pmod(dealt, F.greatest("_main", F.lit(1)))).otherwise(
        F.pmod(dealt, F.col("_rest")))
    met = F.when(large & in_main, F.col("_rest")).otherwise(F.col("_rest") + F.col("_main"))
    cut = cut.withColumn("_s", own.cast("int")).withColumn("_t", F.explode(F.sequence(F.lit(0), met - 1)))
    # Rows of one slice meet in the tile that this slice has with itself, and in no other.
    return _in_tiles(cut.withColumn("part", F.when(F.col("_s") == F.col("_t"), F.col("id")).otherwise(-1 - F.col("_s")))
                     .withColumn("tile", F.least("_s", "_t") * (F.col("_rest") + F.col("_main")) + F.greatest("_s", "_t")))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents`` (doc_id, text, ...).

    Documents of similarity 0.75 or more are linked; ``component_id`` is the smallest
    doc_id reachable over links and ``kept`` marks that document. Null and blank texts
    have no shingles and link with nothing; texts under five words are one shingle.
    Further columns are ignored; an empty table gives an empty result.
    """
    signed = cut_lineage(signatures(documents), "signatures")
    sets = (signed.where("n_shingles > 0").groupBy("set_a", "set_b")
            .agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"),
                 F.min_by("sketch", "doc_id").alias("sketch"), F.max("n_shingles").alias("size")))
    sets = cut_lineage(sets, "sets")
    banded = sets.select("id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    hits = cut_lineage(banded.join(shared, "bucket"), "buckets")
    buckets = cut_lineage(hits.join(sets.select("id", "size", "sketch"), "id"), "buckets")
    texts = cut_lineage(documents.select("doc_id", "text").join(
        hits.select(F.col("id").alias("doc_id")).distinct(), "doc_id"), "candidates")

    links = labels = tried = None
    offer, open_ = 1, True
    while open_:
        rows = _first_tiles(buckets) if labels is None else _all_tiles(_labelled(buckets, labels))
        offers = rows.mapInPandas(_offers(offer, labels is not None), "bucket long, a long, b long, flipped int, more boolean")
        if labels is None:
            # First only the nearest partner of all; that alone joins most groups.
            offers = offers.groupBy("a").agg(F.min_by("b", F.struct("flipped", "b")).alias("b"))
        else:
            # A bucket whose rows have offered every partner is done.
            offers = cut_lineage(offers, "offers")
            held = offers.where("more").select("bucket").distinct()
            open_ = not held.isEmpty()
            buckets = buckets.join(held, "bucket", "left_semi")
        pairs = cut_lineage(offers.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
        fresh = pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti")
        tried = pairs if tried is None else tried.unionByName(fresh)
        found = cut_lineage(_confirmed(fresh, texts), "confirmed")
        if labels is None or not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            labels = cut_lineage(components(links), "labels")
            links = labels.select(F.col("id").alias("a"), F.col("component").alias("b"))
        offer = 2 if offer == 1 else offer * 64

    members = sets.select("set_a", "set_b", "id").join(labels, "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    whole = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(members, ["set_a", "set_b"], "left")
    component = F.coalesce("component_id", "doc_id")
    return whole.select("doc_id", "n_shingles", component.alias("component_id"),
                        (F.col("doc_id") == component).alias("kept"))
