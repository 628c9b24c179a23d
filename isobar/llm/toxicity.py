"""Toxicity by a classifier chain over words and word beginnings.

The categories are predicted one after another: whether a text is junk, whether it is
toxic, and whether it is both. Each category has a linear model that also sees the
probabilities of the categories before it. In training those come from out-of-fold
predictions, so a later model learns how far it can trust an earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.jobs import hashed_sample, on_workers, stored
from isobar.llm.words import Block, blocks, mix

CATEGORIES = ("junk", "toxic", "toxic_junk")
#: Bytes of a word's beginning, which inflected forms share.
STEM = 5


def _features(block: Block) -> np.ndarray:
    """Two 32-bit features for each word: the word without its closing punctuation, and its first bytes."""
    data = np.concatenate((block.data, np.zeros(STEM + 1, np.uint8)))
    lowered = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    starts, ends = block.starts, block.ends
    for _ in range(3):
        last = data[ends - 1]
        mark = ((last < 48) | ((last > 57) & (last < 65))) & (ends - starts > 1)
        ends = ends - mark
    beginning = np.zeros(len(starts), np.uint64)
    for i in range(STEM):
        beginning = (beginning << np.uint64(8)) | np.where(starts + i < ends, lowered[starts + i], 0).astype(np.uint64)
    tail = np.zeros(len(starts), np.uint64)
    for i in range(STEM, 2 * STEM):
        at = np.minimum(starts + i, len(lowered) - 1)
        tail = (tail << np.uint64(8)) | np.where(starts + i < ends, lowered[at], 0).astype(np.uint64)
    whole = mix(mix(beginning) + tail * np.uint64(3) + (ends - starts).astype(np.uint64))
    return np.column_stack((mix(beginning + np.uint64(1)) >> np.uint64(32), whole >> np.uint64(32))).astype(np.uint32)


@dataclass
class Chain:
    """Linear models over the chosen features, in the order of the categories."""

    features: np.ndarray
    weights: list[np.ndarray]

    def probabilities(self, rows: np.ndarray, columns: np.ndarray, count: int) -> np.ndarray:
        earlier = np.zeros((count, 0))
        for w in self.weights:
            earlier = np.column_stack((earlier, _predict(w, rows, columns, count, len(self.features), earlier)))
        return earlier


def _predict(w: np.ndarray, rows: np.ndarray, columns: np.ndarray, count: int, width: int, earlier: np.ndarray) -> np.ndarray:
    total = np.bincount(rows, w[columns], count) + w[-1] + (earlier - 0.5) @ w[width:-1]
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _fit(rows: np.ndarray, columns: np.ndarray, y: np.ndarray, width: int, earlier: np.ndarray, steps: int = 200) -> np.ndarray:
    """Logistic regression on present features, earlier probabilities and a constant, by scaled gradient steps."""
    w, seen = np.zeros(width + earlier.shape[1] + 1), np.full(width + earlier.shape[1] + 1, 1e-6)
    w[-1] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    for _ in range(steps):
        error = _predict(w, rows, columns, len(y), width, earlier) - y
        slope = np.concatenate((np.bincount(columns, error[rows], width), (earlier - 0.5).T @ error, [error.sum()]))
        slope[:-1] += 0.5 * w[:-1]
        seen += slope ** 2
        w -= 0.5 * slope / np.sqrt(seen)
    return w


def fit_chain(documents: list[np.ndarray], labels: np.ndarray, most_features: int = 900, folds: int = 5) -> Chain:
    """Fit on each document's distinct features and its labels, one column per category."""
    count = len(documents)
    owner = np.repeat(np.arange(count), [len(d) for d in documents])
    kinds, place = np.unique(np.concatenate([*documents, np.empty(0, np.uint32)]).astype(np.uint32), return_inverse=True)
    total, chosen = np.bincount(place, minlength=len(kinds)), set()
    for y in labels.T:
        expected = total * (y.mean() if count else 0)
        surprise = (np.bincount(place, y[owner], len(kinds)) - expected) / np.sqrt(expected + 1)
        chosen.update(np.argsort(-surprise)[:most_features // labels.shape[1]].tolist())
    chosen = np.array(sorted(chosen), np.int64)
    column = np.full(len(kinds), -1)
    column[chosen] = np.arange(len(chosen))
    keep = column[place] >= 0
    rows, columns, width = owner[keep], column[place][keep], len(chosen)
    fold, earlier, weights = np.arange(count) % folds, np.zeros((count, 0)), []
    for y in labels.T:
        out = np.zeros(count)
        for k in range(folds):
            train = fold != k
            if not train.any() or train.all():
                continue
            index, inside = np.cumsum(train) - 1, train[rows]
            w = _fit(index[rows[inside]], columns[inside], y[train], width, earlier[train])
            out[~train] = _predict(w, rows, columns, count, width, earlier)[~train]
        weights.append(_fit(rows, columns, y, width, earlier))
        earlier = np.column_stack((earlier, out))
    return Chain(kinds[chosen], weights)


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, threshold: float = 0.3) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) in each category, learning from ``labels`` (doc_id, quality, toxic).

    Learns from at most ``sample_rows`` labelled documents, chosen by a hash of doc_id; rows with a null are
    left out. Returns doc_id, toxic (boolean, from ``threshold`` on), and the probabilities junk_score,
    toxic_score and toxic_junk_score. Null texts count as empty; repeated rows get equal scores; other
    columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marks = (labels.select(*[F.col(c).cast("long").alias(c) for c in ("doc_id", "quality", "toxic")]).dropna()
             .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = _features(block)
                sets = [np.unique(found[a:b]).tobytes() for _, a, b in block.documents()]
                part = batch.slice(block.first, len(sets))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "quality", "toxic")), pa.array(sets, pa.binary())],
                                                 ["doc_id", "quality", "toxic", "features"])

    # the sample is bounded by sample_rows, so its ids can go to every task
    sample = stored(on_workers(rows.join(F.broadcast(stored(hashed_sample(marks, sample_rows), "label-sample")), "doc_id"), describe,
                               "doc_id long, quality long, toxic long, features binary"), "label-features")
    known = sample.dropDuplicates(["doc_id"]).orderBy("doc_id").limit(sample_rows).collect()
    junk, toxic = (np.array([r[i] for r in known], np.float64) for i in (1, 2))
    junk = 1 - junk
    chain = docs.sparkSession.sparkContext.broadcast(
        fit_chain([np.frombuffer(r[3], np.uint32) for r in known], np.column_stack((junk, toxic, junk * toxic))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = chain.value
        for batch in batches:
            for block in blocks(batch.column("text")):
                count, found = len(block.offsets) - 1, _features(block)
                owner = np.repeat(np.arange(count), np.diff(block.offsets))
                at = np.minimum(np.searchsorted(model.features, found), max(0, len(model.features) - 1))
                hit = (model.features[at] == found) if len(model.features) else np.zeros(found.shape, bool)
                width = max(1, len(model.features))
                pairs = np.unique((owner[:, None] * width + at)[hit])
                result = model.probabilities(pairs // width, pairs % width, count)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[block.first:block.first + count], pa.array(result[:, 1] >= threshold),
                     *(pa.array(c) for c in result.T)], ["doc_id", "toxic", *(f"{c}_score" for c in CATEGORIES)])

    return on_workers(rows, score, "doc_id long, toxic boolean, junk_score double, toxic_score double, toxic_junk_score double")
