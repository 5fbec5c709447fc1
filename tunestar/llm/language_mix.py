"""Language proportions of documents by expectation-maximisation.

Every language is a distribution over hashed byte trigrams, counted over all labelled
training texts. A document is a mixture of these distributions: expectation-maximisation
finds its proportions, and languages leave the mixture while that raises the likelihood
penalised by half the logarithm of the text's length for each language kept.

Trigrams that speak for the same two languages about equally strongly share a cell, so a
document of any length is a short row of cell counts and whole batches are fitted at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
TRIGRAM_BITS = 14
STRENGTHS = 12
ROUNDS = 12
PIECE_BYTES = 1 << 20
_SIZE = 1 << TRIGRAM_BITS


class Model(NamedTuple):
    languages: list[str]
    cell_of: np.ndarray
    chances: np.ndarray


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each hashed byte trigram occurs in the lower-cased text between two spaces."""
    data = f" {text or ''} ".lower().encode("utf-8", "surrogatepass")
    total = np.zeros(_SIZE, dtype=np.int64)
    for i in range(0, max(len(data) - 2, 0), PIECE_BYTES):
        b = np.frombuffer(data[i:i + PIECE_BYTES + 2], dtype=np.uint8).astype(np.uint32)
        mixed = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA6B)) ^ (b[2:] * np.uint32(0xC2B2AE35))
        total += np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - TRIGRAM_BITS), minlength=_SIZE)
    return total


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            totals[lang] = totals.get(lang, 0) + trigram_counts(text)
    for lang, total in totals.items():
        grams = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "gram": grams, "n": total[grams]})


def learn(training: DataFrame) -> Model:
    """Trigram distributions of every language in ``training`` (text, lang).

    Rows with a null text or language teach nothing. The driver receives 16,384 counts
    for each language, whatever the number of documents.
    """
    rows = (training.select("text", "lang").where("text is not null and lang is not null")
            .mapInPandas(_counted, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), _SIZE), 0.5)
    counts[rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=int),
           rows["gram"].to_numpy(dtype=int)] += rows["n"].to_numpy(dtype=float)
    shares = counts / counts.sum(axis=1, keepdims=True)
    if len(languages) < 2:
        return Model(languages, np.zeros(_SIZE, dtype=np.int64), np.ones((len(languages), 1)))
    order = np.argsort(-shares, axis=0, kind="stable")
    first, second = np.take_along_axis(shares, order[:2], axis=0)
    strength = np.minimum(np.log2(first / second) * 2, STRENGTHS - 1).astype(int)
    cells, cell_of = np.unique((order[0] * len(languages) + order[1]) * STRENGTHS + strength, return_inverse=True)
    chances = np.stack([np.bincount(cell_of, weights=row, minlength=len(cells)) for row in shares])
    return Model(languages, cell_of, chances)


def _fit(counts: np.ndarray, chances: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions after some rounds from the given start, and their log-likelihood."""
    size = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    for _ in range(ROUNDS):
        shares = shares * ((counts / np.maximum(shares @ chances, 1e-300)) @ chances.T) / size
    return shares, (counts * np.log(np.maximum(shares @ chances, 1e-300))).sum(axis=1)


def proportions(counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Language proportions of each row of cell counts, over the languages worth keeping."""
    n, languages = len(counts), len(chances)
    shares, likely = _fit(counts, chances, np.full((n, languages), 1 / languages))
    price = 0.5 * np.log(np.maximum(counts.sum(axis=1), 2))
    active, rows = np.ones((n, languages), dtype=bool), np.arange(n)
    while len(rows):
        rows = rows[active[rows].sum(axis=1) > 1]
        weakest = np.where(active[rows], shares[rows], np.inf).argmin(axis=1)
        fewer = active[rows]
        fewer[np.arange(len(rows)), weakest] = False
        start = np.where(fewer, np.maximum(shares[rows], 1e-6), 0)
        tried, reached = _fit(counts[rows], chances, start / start.sum(axis=1, keepdims=True))
        better = reached + price[rows] >= likely[rows]
        rows = rows[better]
        shares[rows], likely[rows], active[rows] = tried[better], reached[better], fewer[better]
    return shares / np.maximum(shares.sum(axis=1, keepdims=True), 1e-300)


def _predicted(model) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        languages, cell_of, chances = model.value
        for batch in batches:
            for i in range(0, len(batch), 1024):
                part = batch.iloc[i:i + 1024]
                known = [bool(languages) and any(map(str.isalpha, text or "")) for text in part["text"]]
                counts = np.array([np.bincount(cell_of, weights=trigram_counts(text), minlength=chances.shape[1])
                                   for text, k in zip(part["text"], known) if k]).reshape(sum(known), chances.shape[1])
                mixes = iter(proportions(counts, chances) if len(counts) else ())
                rows = []
                for k in known:
                    mix = next(mixes) if k else ()
                    kept = {languages[j]: float(mix[j]) for j in np.argsort(-np.asarray(mix), kind="stable") if mix[j] > 0}
                    best = next(iter(kept), UNKNOWN)
                    rows.append((best, min(1.0, kept.get(best, 0.0)), kept))
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "lang_pred": [r[0] for r in rows],
                                    "score": [r[1] for r in rows], "mixture": [r[2] for r in rows]})
    return run


def language_mixtures(documents: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score, mixture) of every document, learned from ``training``.

    ``mixture`` maps each language of the text to its proportion, ``lang_pred`` is the
    largest and ``score`` its proportion; ties go to the first language by name. A null
    text or one without a letter gives ``und``, 0 and an empty mixture, and so does every
    text when nothing was learned.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(learn(training))
    return documents.select("doc_id", "text").mapInPandas(
        _predicted(model), "doc_id long, lang_pred string, score double, mixture map<string,double>")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part
