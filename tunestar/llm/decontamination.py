"""Find benchmark items inside training documents, exact or edited.

The rare word n-grams of the test items are the seeds: those that few items share, so that a
common opening such as "which of the following" points at nothing. Each seed hit places an
item in a window of a document, however many documents hold the seed, so copies are found
alike in one document and in thousands. Smith-Waterman alignment over words scores the window,
which finds copies with words changed, dropped or added; windows that hold too few words
of the item to reach the least score are left out before.

The items are taken in blocks of bounded size; every block is compared with all
documents, whose texts never leave their partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.words import ngram_hashes, word_hashes
from tunestar.session import cut_lineage

SEED_WORDS = 3
#: Items that hold a seed at most; an item's own rarest seeds always count.
SEED_ITEMS = 8
OWN_SEEDS = 12
#: Shorter items are no more than a phrase and are left out.
LEAST_WORDS = SEED_WORDS
#: Shorter items resemble other text by chance, so only exact copies of them count.
EXACT_BELOW = 8
LEAST_SCORE = 0.4
BLOCK_WORDS = 1_000_000
PENALTY = 1.0
_TABLE_BITS = 22
_ALIGNED = "doc_id long, item_id long, score double, first_word long, last_word long"


class Block(NamedTuple):
    """Seeds of a bounded number of items: ``seeds`` sorted, each with item row and position."""

    ids: np.ndarray
    words: list[np.ndarray]
    seeds: np.ndarray
    items: np.ndarray
    places: np.ndarray
    table: np.ndarray


def _items_of(seeds: np.ndarray, items: np.ndarray) -> np.ndarray:
    """For each seed the number of items that hold it."""
    order = np.lexsort((items, seeds))
    s, i = seeds[order], items[order]
    group = np.cumsum(np.r_[True, s[1:] != s[:-1]]) - 1
    found = np.bincount(group, weights=np.r_[True, (s[1:] != s[:-1]) | (i[1:] != i[:-1])])
    held = np.empty(len(seeds), dtype=np.int64)
    held[order] = found[group]
    return held


def _least(item: np.ndarray, least_score: float) -> float:
    return least_score if len(item) >= EXACT_BELOW else 1 - 1e-9


def _block(ids: list[int], words: list[np.ndarray]) -> Block:
    grams = [ngram_hashes(w, SEED_WORDS) for w in words]
    seeds = np.concatenate(grams)
    items = np.repeat(np.arange(len(ids)), [len(g) for g in grams])
    places = np.concatenate([np.arange(len(g)) for g in grams])
    held = _items_of(seeds, items)
    rarest = np.lexsort((held, items))
    rank = np.empty(len(seeds), dtype=np.int64)
    rank[rarest] = np.arange(len(seeds)) - np.searchsorted(items[rarest], items[rarest])
    order = np.argsort(seeds, kind="stable")
    order = order[(held[order] <= SEED_ITEMS) | (rank[order] < OWN_SEEDS)]
    seeds, items, places = seeds[order], items[order], places[order]
    table = np.zeros(1 << _TABLE_BITS, dtype=bool)
    table[seeds >> np.uint64(64 - _TABLE_BITS)] = True
    return Block(np.array(ids), words, seeds, items, places, table)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    ids, words, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("item_id is not null").toLocalIterator():
        w = word_hashes(row["text"])
        if len(w) >= LEAST_WORDS:
            ids, words, size = [*ids, row["item_id"]], [*words, w], size + len(w)
        if size >= BLOCK_WORDS:
            yield ids, words
            ids, words, size = [], [], 0
    if ids:
        yield ids, words


def _hits(block: Block, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the document whose n-gram is a seed, and the seed's first row."""
    grams = ngram_hashes(words, SEED_WORDS)
    at = np.flatnonzero(block.table[grams >> np.uint64(64 - _TABLE_BITS)])
    row = np.searchsorted(block.seeds, grams[at])
    same = row < len(block.seeds)
    same[same] = block.seeds[row[same]] == grams[at[same]]
    return at[same], row[same]


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The rows as one table, and which of its cells they fill."""
    known = np.arange(max(map(len, rows))) < np.array([len(x) for x in rows])[:, None]
    table = np.zeros(known.shape, np.uint64)
    table[known] = np.concatenate(rows)
    return table, known


def shared_words(items: list[np.ndarray], windows: list[np.ndarray]) -> np.ndarray:
    """Share of each item's words that its window holds: no alignment scores higher."""
    (left, known_l), (right, known_r) = _padded(items), _padded(windows)
    held = np.zeros(len(items))
    for i in range(left.shape[1]):
        held += ((left[:, i:i + 1] == right) & known_r).any(axis=1) & known_l[:, i]
    return held / known_l.sum(axis=1)


def align(items: list[np.ndarray], windows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item with its window: score per item word, and where it ends."""
    (left, known_l), (right, known_r) = _padded(items), _padded(windows)
    m, w = left.shape[1], right.shape[1]
    steps = np.arange(w + 1, dtype=np.float32) * PENALTY
    row, best, end = (np.zeros((len(items), w + 1), np.float32), np.zeros(len(items), np.float32),
                      np.zeros(len(items), np.int64))
    for i in range(m):
        match = (left[:, i:i + 1] == right) & known_l[:, i:i + 1] & known_r
        new = np.maximum(row - PENALTY, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(match, np.float32(1), np.float32(-PENALTY)))
        row = np.maximum.accumulate(new + steps, axis=1) - steps
        at = row.argmax(axis=1)
        top = row[np.arange(len(row)), at]
        better = top > best
        best[better], end[better] = top[better], at[better]
    return best / np.array([len(x) for x in items]), end


def _windows(block: Block, words: np.ndarray) -> list[tuple[int, int, int]]:
    """(item row, start, end) of the parts of a document that seeds point at."""
    at, row = _hits(block, words)
    found = set()
    for p, r in zip(at.tolist(), row.tolist()):
        seed = block.seeds[r]
        while r < len(block.seeds) and block.seeds[r] == seed:
            item = int(block.items[r])
            size = len(block.words[item])
            # Starts are rounded to half an item, so hits of one copy share a window.
            start = (p - int(block.places[r])) // max(1, size // 2) * max(1, size // 2)
            found.add((item, max(0, start - size // 2), min(len(words), start + 2 * size)))
            r += 1
    return sorted(found)


def _aligned(block, least_score: float) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        b = block.value
        for batch in batches:
            held, rows = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = word_hashes(text)
                for item, start, end in _windows(b, words):
                    held.append((doc_id, item, start, words[start:end].copy()))
                    if len(held) >= 512:
                        rows += _scored(b, held, least_score)
                        held = []
            yield pd.DataFrame(rows + _scored(b, held, least_score),
                               columns=["doc_id", "item_id", "score", "first_word", "last_word"])
    return run


def _scored(block: Block, held: list[tuple], least_score: float) -> list[tuple]:
    """Windows that align well enough, with the words of the document they span."""
    held = sorted(held, key=lambda h: len(block.words[h[1]]))
    rows = []
    for i in range(0, len(held), 128):
        part = held[i:i + 128]
        shared = shared_words([block.words[h[1]] for h in part], [h[3] for h in part])
        part = [h for h, s in zip(part, shared) if s >= _least(block.words[h[1]], least_score)]
        if not part:
            continue
        scores, ends = align([block.words[h[1]] for h in part], [h[3] for h in part])
        part = [(h, float(s), int(e)) for h, s, e in zip(part, scores, ends)
                if s >= _least(block.words[h[1]], least_score)]
        if part:
            back = align([block.words[h[1]][::-1] for h, _, _ in part], [h[3][:e][::-1] for h, _, e in part])[1]
            rows += [(h[0], int(block.ids[h[1]]), s, h[2] + e - int(length), h[2] + e - 1)
                     for (h, s, e), length in zip(part, back)]
    return rows


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """(doc_id, item_id, score, first_word, last_word): benchmark items found in documents.

    One row per document and item, for the best copy: ``score`` is the alignment score
    per item word (1 for an exact copy, 0.4 at least) and the word positions count from 0.
    Null texts hold nothing; items under eight words count only where they are copied exactly,
    those with a null id or under three words are left out;
    repeated items count once; further columns are ignored; an empty table on either
    side gives an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text").where("text is not null")
    found = spark.createDataFrame([], _ALIGNED)
    for ids, words in _blocks(benchmark):
        sent = spark.sparkContext.broadcast(_block(ids, words))
        found = found.unionByName(cut_lineage(texts.mapInPandas(_aligned(sent, least_score), _ALIGNED), "leaks"))
        sent.unpersist()
    best = F.max(F.struct("score", (-F.col("first_word")).alias("_first"), "last_word")).alias("best")
    return (found.groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.score", (-F.col("best._first")).alias("first_word"), "best.last_word"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return documents.join(find_leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
