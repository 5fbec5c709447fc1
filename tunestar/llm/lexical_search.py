"""Ranked lexical search, reversed: documents stream past an index of the queries.

The queries ("items") are few and the documents many, so the inverted index is built over
the items' terms and broadcast. Each task counts the terms of its documents one at a time,
adds up the scores of all items through the index and keeps a bounded heap of the best
documents per item; the heaps are merged at the end. No document term is shuffled. Items
are taken in blocks, so an index has a fixed largest size however many items there are.

Scores follow BM25 with length normalisation, in integers, so they are equal on every machine.
"""

from __future__ import annotations

import heapq
import itertools
import math
import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.llm.words import pieces_between_words

#: A term is a longest run of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: (item, term) pairs in one broadcast index; about 50 MB.
INDEX_ENTRIES = 500_000

_LETTERS_DIGITS = (string.ascii_letters + string.digits).encode()
_FOLD = bytes(c if c in _LETTERS_DIGITS or c > 127 else 32 for c in range(256)).lower()
_DOCUMENTS, _TERMS = -1, -2
_NO_ID = 1 << 63


class Index(NamedTuple):
    """Terms of a block of items; the items of term i are ``items[starts[i]:starts[i + 1]]``."""

    terms: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray
    item_ids: list


def term_counts(text: str | None) -> Counter[bytes]:
    """Occurrences of each term of a whole text; only A-Z are lower-cased."""
    found: Counter[bytes] = Counter()
    for piece in pieces_between_words((text or "").encode("utf-8", "surrogatepass").translate(_FOLD)):
        found.update(piece.split())
    return found


def _item_terms(items: DataFrame) -> DataFrame:
    folded = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return items.select("item_id", F.explode(F.regexp_extract_all(folded, F.lit(TERM), F.lit(0))).alias("term")).distinct()


def _indexes(items: DataFrame, entries: int) -> Iterator[Index]:
    """Indexes over consecutive items, each closed by the item that fills it."""
    rows = _item_terms(items).orderBy("item_id").toLocalIterator()
    postings: dict[bytes, list[int]] = {}
    ids: list = []

    def index() -> Index:
        sizes = [len(found) for found in postings.values()]
        return Index({term: i for i, term in enumerate(postings)}, np.cumsum([0, *sizes]),
                     np.fromiter(itertools.chain.from_iterable(postings.values()), np.int64, sum(sizes)), ids)

    held = 0
    for item_id, terms in itertools.groupby(rows, key=lambda row: row.item_id):
        for row in terms:
            postings.setdefault(row.term.encode(), []).append(len(ids))
            held += 1
        ids.append(item_id)
        if held >= entries:
            yield index()
            postings, ids, held = {}, [], 0
    if ids:
        yield index()


def _frequencies(documents: DataFrame, shared) -> dict[int, int]:
    """Documents that hold each term of the index, all documents with a term, and all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value.terms
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts = term_counts(text.as_py())
                if counts:
                    found[_DOCUMENTS] += 1
                    found[_TERMS] += counts.total()
                    found.update(map(terms.__getitem__, terms.keys() & counts.keys()))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64())],
                                         names=["term", "n"])

    sums = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {row.term: row.n for row in sums.toLocalIterator()}


def _best(documents: DataFrame, shared, found: dict[int, int], top: int, schema: T.StructType,
          item_arrow: pa.DataType) -> DataFrame:
    """(item_id, doc_id, score): the best documents of each task for each item."""
    n_docs, n_terms = found[_DOCUMENTS], found[_TERMS]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found.get(i, 0) + 1)))
                        for i in range(len(shared.value.terms))], dtype=np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, starts, items, item_ids = shared.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in item_ids]
        least = np.ones(len(item_ids), dtype=np.int64)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                counts = term_counts(text.as_py())
                shared_terms = terms.keys() & counts.keys()
                if not shared_terms:
                    continue
                at = np.fromiter(map(terms.__getitem__, shared_terms), np.int64, len(shared_terms))
                tf = np.fromiter(map(counts.__getitem__, shared_terms), np.int64, len(shared_terms))
                length = 10 + 90 * counts.total() * n_docs // n_terms
                gains = weights[at] * (1_000_000_000 * tf // (1000 * tf + 8 * length))
                sizes = starts[at + 1] - starts[at]
                places = np.arange(sizes.sum()) + np.repeat(starts[at] - np.cumsum(sizes) + sizes, sizes)
                scores = np.zeros(len(item_ids), dtype=np.int64)
                np.add.at(scores, items[places], np.repeat(gains, sizes))
                rank = -doc_id.as_py() if doc_id.is_valid else -_NO_ID
                for item in np.flatnonzero(scores >= least):
                    heap, entry = heaps[item], (int(scores[item]), rank)
                    if len(heap) < top:
                        heapq.heappush(heap, entry)
                    elif entry > heap[0]:
                        heapq.heapreplace(heap, entry)
                    if len(heap) == top:
                        least[item] = heap[0][0]
        best = [(item_ids[i], None if rank == -_NO_ID else -rank, score)
                for i, heap in enumerate(heaps) for score, rank in heap]
        if best:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in
                                              zip(zip(*best), (item_arrow, pa.int64(), pa.int64()))], names=schema.names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)


def search_documents(documents: DataFrame, items: DataFrame, top: int = 10,
                     index_entries: int = INDEX_ENTRIES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents for each item, best first.

    ``documents`` holds doc_id (an integer) and text, ``items`` item_id and text. Only
    documents with a score above 0 are listed, equal scores by ascending doc_id with a null
    one last. Rows that share an item_id are one item with the terms of all of them; an item
    without terms has no rows. A repeated document counts and is listed each time. Null texts
    have no terms; further columns are ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    schema = T.StructType([T.StructField("item_id", items.schema["item_id"].dataType),
                           T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    item_arrow = items.select("item_id").limit(0).toArrow().schema.field(0).type
    found = [spark.createDataFrame([], schema)]
    for index in _indexes(items, index_entries):
        shared = spark.sparkContext.broadcast(index)
        frequencies = _frequencies(documents, shared)
        if _DOCUMENTS in frequencies:
            found.append(_best(documents, shared, frequencies, top, schema, item_arrow))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))
