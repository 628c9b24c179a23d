"""Text quality by a generalised additive model with pairwise interactions.

Each document becomes a few figures about its characters, words and lines. The model
is one lookup table per figure and one per chosen pair of figures, over quantile bins.
Cyclic boosting fills them: each turn adds a shallow tree on one figure (or pair) to
its table. A score is the sum of the bins that a document falls in, so it can be read
off and explained figure by figure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.jobs import KEY, hashed_sample, keyed, on_workers, stored
from isobar.llm.words import blocks, grams

FIGURES = ("words", "word_length", "capitals", "digits", "symbols", "stops", "exclamations", "wide", "spaces",
           "distinct_words", "distinct_trigrams", "top_word", "short_words", "long_words")
_CLASSES = np.zeros(256, np.int64)
for _i, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>@{}[]\\/~^_=+", b".,;:?", b"!", bytes(range(128, 256)), b" \t\n\r\x0b\x0c")):
    _CLASSES[list(_chars)] = _i + 1


def figures(docs: DataFrame) -> DataFrame:
    """doc_id, _text_key and the figures (array in the order of FIGURES) of every row; null and empty texts have zeros."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                count = len(block.offsets) - 1
                sizes = np.diff(block.offsets)
                rows = batch.column("text")[block.first:block.first + count]
                size = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in rows.cast(pa.binary())], np.int64)
                owner = np.repeat(np.arange(count), size)
                chars = np.bincount(owner * 8 + _CLASSES[block.data], minlength=count * 8).reshape(count, 8)
                lengths, words = block.ends - block.starts, np.repeat(np.arange(count), sizes)
                shares = chars[:, 1:] / np.maximum(size, 1)[:, None]
                trigrams = grams(block.hashes, 3)
                variety = np.zeros((count, 3))
                for i, (_, a, b) in enumerate(block.documents()):
                    if b > a:
                        kinds, times = np.unique(block.hashes[a:b], return_counts=True)
                        whole = max(1, b - a - 2)
                        variety[i] = len(kinds) / (b - a), len(np.unique(trigrams[a:max(a, b - 2)])) / whole, times.max() / (b - a)
                per_word = np.maximum(sizes, 1)
                table = np.column_stack((
                    np.log1p(sizes), np.bincount(words, lengths, count) / per_word, shares, variety,
                    np.bincount(words, lengths <= 3, count) / per_word, np.bincount(words, lengths >= 15, count) / per_word))
                values = pa.array(table.astype(np.float32).ravel())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[block.first:block.first + count] for c in ("doc_id", KEY)),
                     pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * len(FIGURES)), values)],
                    ["doc_id", KEY, "figures"])

    return on_workers(keyed(docs), describe, f"doc_id long, {KEY} long, figures array<float>")


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of bins with gradient sums g and curvature sums h."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    all_g, all_h = g.sum(), h.sum()
    gain = left_g ** 2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g ** 2 / (all_h + 1)
    at = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[at]), at + 1) if len(gain) else (0.0, 0)


def _tree(g: np.ndarray, h: np.ndarray, axis: int = 0) -> tuple[float, np.ndarray]:
    """A tree of two levels over a table of bins (cut along ``axis``, then along the other or the same)."""
    g, h = (np.moveaxis(x, axis, 0) for x in (g, h))
    other = tuple(range(1, g.ndim))
    gain, cut = _best_cut(g.sum(axis=other), h.sum(axis=other))
    step = np.zeros_like(g)
    for part in (slice(0, cut), slice(cut, None)):
        pg, ph = (x[part].sum(axis=0) if x.ndim > 1 else x[part] for x in (g, h))
        more, at = _best_cut(pg, ph) if len(pg) > 1 else (0.0, len(pg))
        gain += more
        for leaf in (slice(0, at), slice(at, None)):
            value = pg[leaf].sum() / (ph[leaf].sum() + 1)
            if g.ndim > 1:
                step[part, leaf] = value
            else:
                step[part][leaf] = value
    return gain, np.moveaxis(step, 0, axis)


@dataclass
class AdditiveModel:
    """Lookup tables over binned figures: ``edges`` per figure, ``tables`` keyed by one or two figures."""

    base: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        bins, total = self.bins(x), np.full(len(x), self.base)
        for on, table in self.tables.items():
            total += table[tuple(bins[:, i] for i in on)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, bins: int = 24, turns: int = 120, pairs: int = 6, rate: float = 0.15) -> AdditiveModel:
    """Fit on rows of figures ``x`` with labels ``y`` (0 or 1); without rows the model answers 0.5."""
    share = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.empty(0) for c in x.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges)
    if not len(x):
        return model
    at, total = model.bins(x), np.full(len(x), model.base)

    def sums(on: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = [len(edges[i]) + 1 for i in on]
        place = np.ravel_multi_index([at[:, i] for i in on], shape)
        p = 1 / (1 + np.exp(-total))
        return place, *(np.bincount(place, v, int(np.prod(shape))).reshape(shape) for v in (y - p, p * (1 - p)))

    def boost(terms: list[tuple[int, ...]]) -> None:
        nonlocal total
        for _ in range(turns):
            for on in terms:
                place, g, h = sums(on)
                _, step = max((_tree(g, h, axis) for axis in range(len(on))), key=lambda t: t[0])
                model.tables[on] = model.tables.get(on, 0) + rate * step
                total = total + rate * step.ravel()[place]

    boost([(i,) for i in range(x.shape[1])])
    every = [(i, j) for i in range(x.shape[1]) for j in range(i)]
    gains = [max(_tree(*sums(on)[1:], axis)[0] for axis in (0, 1)) for on in every]
    boost([every[i] for i in np.argsort(gains)[::-1][:pairs]])
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, threshold: float = 0.7) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by what ``labels`` (doc_id, quality 0 or 1) marks as good.

    Learns from at most ``sample_rows`` labelled documents, chosen by a hash of doc_id; null labels are left
    out, and of an id with several labels the lowest counts. Returns doc_id, score (0 to 1), predicted
    (1 from ``threshold`` on) and _text_key. Repeated rows get equal scores; null texts count as empty; other columns are ignored.
    """
    found = stored(figures(docs), "text-figures")
    marks = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("quality"))
             .dropna().groupBy("doc_id").agg(F.min("quality").alias("quality")))
    labelled = stored(found.join(marks, "doc_id").dropDuplicates(["doc_id"]), "labelled-figures")
    known = hashed_sample(labelled, sample_rows).select("figures", "quality").collect()
    x = np.array([r[0] for r in known], np.float32).reshape(-1, len(FIGURES))
    model = docs.sparkSession.sparkContext.broadcast(fit(x, np.array([r[1] for r in known])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("figures").flatten().to_numpy().reshape(-1, len(FIGURES))
            result = model.value.score(values)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(result), pa.array((result >= threshold).astype(np.int32)),
                                              batch.column(KEY)], ["doc_id", "score", "predicted", KEY])

    return on_workers(found, score, f"doc_id long, score double, predicted int, {KEY} long")
