"""Quality scores from document statistics by a random-feature kernel machine.

Statistics of the whole text (characters, words, repetition) pass through random Fourier
features, which approximate a Gaussian kernel (Rahimi and Recht, 2007). Ridge regression
on the labels needs only sums over the training rows; isotonic regression then turns raw
scores into chances, using for every row the score of a model that has not seen it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.words import ngram_hashes, word_hashes
from tunestar.session import cut_lineage

STATISTICS = 16
FEATURES = 256
WIDTH = 3.0
RIDGE = 0.3
#: The labelled rows used for fitting; of more, a share chosen by the hash of the id.
MOST_LABELS = 5_000_000
FIT_TASKS = 16
FURTHEST = 4.0
BINS = 400

_KINDS = np.full(256, 6, dtype=np.int64)  # 0 lower, 1 upper, 2 digit, 3 blank, 4 sentence mark, 5 beyond ASCII, 6 other
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 0, 1, 2, 5
_KINDS[[9, 10, 11, 12, 13, 32]] = 3
_KINDS[[33, 34, 39, 44, 46, 58, 59, 63]] = 4


class Model(NamedTuple):
    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray


def statistics(text: str | None) -> list[float]:
    """Statistics of a whole text; all of them are defined for an empty one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    kinds = np.bincount(_KINDS, weights=np.bincount(np.frombuffer(data, np.uint8), minlength=256), minlength=7)
    size, letters = max(len(data), 1), max(kinds[0] + kinds[1] + kinds[5], 1)
    words = word_hashes(text)
    count = max(len(words), 1)
    different, repeats = np.unique(words, return_counts=True)
    triples = ngram_hashes(words, 3)
    lines = (text or "").split("\n")
    return [np.log1p(len(words)), (size - kinds[3]) / count, kinds[1] / letters, kinds[2] / size, kinds[3] / size,
            kinds[4] / count, kinds[6] / count, np.log1p(kinds[6]), len(different) / count,
            np.log1p(len(different)) / np.log1p(count), repeats.max(initial=0) / count,
            float((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0.0,
            len(np.unique(triples)) / max(len(triples), 1), np.log1p(count / len(lines)), len(set(lines)) / len(lines),
            data.count(b"!") / count]


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "stats": [np.array(statistics(t)) for t in batch["text"]]})


def document_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, stats) of every document; null texts count as empty."""
    return documents.select("doc_id", "text").mapInPandas(_measured, "doc_id long, stats array<double>")


def _raised(stats: pd.Series, middle: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    random = np.random.default_rng(3)
    turn, shift = random.normal(0, 1 / WIDTH, (STATISTICS, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES)
    x = np.clip((np.stack(list(stats)) - middle) / spread, -FURTHEST, FURTHEST)
    return np.hstack([np.cos(x @ turn + shift) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])


def _isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` by weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            total = blocks[-1][1] + w
            blocks[-1] = [(blocks[-1][0] * blocks[-1][1] + v * w) / total, total, blocks[-1][2] + n]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def fit(stats: DataFrame, labels: DataFrame) -> Model:
    """Fit to ``labels`` (doc_id, quality 0/1); rows without a label teach nothing.

    Every task sums its own normal equations, so the driver receives at most
    ``FIT_TASKS`` matrices of a fixed size. Without labels every score is 0.5.
    """
    known = stats.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    share = min(1.0, MOST_LABELS / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    known = cut_lineage(known.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)))
                        .repartition(FIT_TASKS), "labelled")
    parts = [f(F.element_at("stats", i + 1)) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]
    moments = np.array([x or 0.0 for x in known.agg(*parts).first()])
    middle, spread = moments[:STATISTICS], np.maximum(moments[STATISTICS:], 1e-6)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = _raised(batch["stats"], middle, spread)
            zy = np.hstack([z, batch["quality"].to_numpy(dtype=float)[:, None]])
            for fold in (0, 1):
                own = (batch["fold"] == fold).to_numpy()
                total[fold] += z[own].T @ zy[own]
        yield pd.DataFrame({"total": [total.tobytes()]})

    total = sum((np.frombuffer(r["total"]).reshape(2, FEATURES + 1, -1)
                 for r in known.mapInPandas(sums, "total binary").toLocalIterator()),
                np.zeros((2, FEATURES + 1, FEATURES + 2)))
    penalty = np.diag(np.r_[np.full(FEATURES, RIDGE), 1e-6])
    solve = lambda t: np.linalg.solve(t[:, :-1] + penalty, t[:, -1])
    unseen, weights = np.stack([solve(total[1]), solve(total[0])]), solve(total.sum(axis=0))

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = (_raised(batch["stats"], middle, spread) * unseen[batch["fold"].to_numpy(dtype=int)]).sum(axis=1)
            yield pd.DataFrame({"bin": np.round(np.clip(raw, -1, 2) * BINS).astype(int), "quality": batch["quality"]})

    bins = (known.mapInPandas(binned, "bin long, quality long").groupBy("bin")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("quality").alias("mean")).toPandas().sort_values("bin"))
    if bins.empty:
        return Model(middle, spread, weights, np.array([0.0]), np.array([0.5]))
    return Model(middle, spread, weights, bins["bin"].to_numpy() / BINS,
                 _isotonic(bins["mean"].to_numpy(), bins["n"].to_numpy()))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every document: the chance that its quality label is 1.

    ``labels`` (doc_id, quality) are the rows to learn from; null or other values than 0
    and 1 are left out. Scores use the text only. Null and empty texts are scored like
    any other; further columns are ignored; an empty table gives an empty result.
    """
    stats = cut_lineage(document_statistics(documents), "statistics")
    model = fit(stats, labels)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                raw = _raised(batch["stats"], model.middle, model.spread) @ model.weights
                # A trace of the raw score keeps the order within equal chances.
                chance = 0.999 * np.interp(raw, model.steps, model.chances) + 0.001 * np.clip(raw, 0, 1)
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": np.clip(chance, 0, 1)})

    return stats.mapInPandas(scored, "doc_id long, score double")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, with all their columns."""
    rejected = quality_scores(documents, labels).where("score < 0.5").select("doc_id")
    return documents.join(rejected, "doc_id", "left_anti")
