"""Removal of passages that an earlier document holds too, by seed and extend.

A seed is the smallest gram hash of a window (winnowing), so equal windows have
equal seeds. Documents are joined on seeds. Each occurrence is then extended both
ways: first all windows around the seed at once, as one run of text; where whole
runs differ, window by window. Every comparison is against the smallest doc_id of
a group, never between all members, so a passage in very many documents costs one
row for each of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.jobs import KEY, keyed, on_workers, stored
from isobar.llm.words import Block, blocks, grams, mix, powers, sliding, within

SEED_WORDS = 20


def _runs(block: Block, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, seed, hash of all words) of each run of windows with one seed."""
    at = within(block, window)
    if not len(at):
        return at, at, at.astype(np.uint64), at.astype(np.uint64)
    seeds = sliding(grams(block.hashes, min(SEED_WORDS, window)), max(1, window - SEED_WORDS + 1))[at]
    new = np.flatnonzero(np.concatenate(([True], (seeds[1:] != seeds[:-1]) | (np.diff(at) > 1))))
    first, count = at[new], np.diff(np.concatenate((new, [len(at)])))
    base = 0xA0761D6478BD642F
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(block.hashes * powers(base, len(block.hashes)))))
    words = (sums[first + count + window - 1] - sums[first]) * powers(pow(base, -1, 1 << 64), len(sums))[first]
    return first, count, seeds[new], mix(words + count.astype(np.uint64))


def repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """(_text_key, spans): the words of each text covered by a window that a smaller doc_id also holds.

    ``spans`` lists (start, end) word positions, end exclusive; they may overlap. Words are compared as
    written and cut at ASCII white space. Windows are judged on the input. Texts that lose nothing have no
    row. Rows without a doc_id neither lose words nor cause others to; repeated rows get equal results.
    """
    texts = keyed(docs)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), lower=False):
                first, count, seeds, words = _runs(block, window)
                rows = block.owners()[first]
                start = first - block.offsets[rows - block.first]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), batch.column(KEY).take(pa.array(rows)),
                     pa.array(seeds.view(np.int64)), pa.array(words.view(np.int64)),
                     pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                    ["doc_id", KEY, "seed", "words", "start", "count"])

    found = on_workers(texts.where("doc_id is not null"), runs,
                       f"doc_id long, {KEY} long, seed long, words long, start int, count int")
    found = stored(found, "seed-runs")
    common = (found.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("seed"))
    shared = stored(found.join(common, "seed"), "shared-seeds")
    firsts = shared.groupBy("seed", "words").agg(F.min("doc_id").alias("source"))
    several = firsts.groupBy("seed").agg(F.count("*").alias("texts"))
    judged = stored(shared.join(firsts.join(several, "seed"), ["seed", "words"]), "judged-runs")
    whole = judged.where("doc_id > source").select(KEY, "start", (F.col("start") + F.col("count") + (window - 1)).alias("end"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), lower=False):
                hashes = grams(block.hashes, window)
                for row, begin, _ in block.documents():
                    parts = batch.column("runs")[row].values
                    start, count = (parts.field(n).to_numpy().astype(np.int64) for n in ("start", "count"))
                    at = np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(batch.column("doc_id")[row], len(at)), pa.repeat(batch.column(KEY)[row], len(at)),
                         pa.array(np.repeat(parts.field("seed").to_numpy(), count)),
                         pa.array(hashes[at + begin].view(np.int64)), pa.array(at.astype(np.int32))],
                        ["doc_id", KEY, "seed", "window", "start"])

    open_runs = (judged.where("doc_id = source and texts > 1").groupBy(KEY)
                 .agg(F.collect_set(F.struct("seed", "start", "count")).alias("runs")))
    single = stored(on_workers(texts.join(open_runs, KEY), windows,
                               f"doc_id long, {KEY} long, seed long, window long, start int"), "windows")
    lowest = single.groupBy("seed", "window").agg(F.min("doc_id").alias("source"))
    parts = (single.join(lowest, ["seed", "window"]).where("doc_id > source")
             .select(KEY, "start", (F.col("start") + window).alias("end")))
    return stored(whole.union(parts).groupBy(KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans")), "spans")


def covered(spans: pa.Scalar, words: int) -> np.ndarray:
    """Which of a text's words lie in its ``spans`` (null: none)."""
    marks = np.zeros(words + 1, np.int64)
    if spans.is_valid:
        np.add.at(marks, spans.values.field("start").to_numpy(), 1)
        np.add.at(marks, spans.values.field("end").to_numpy(), -1)
    return np.cumsum(marks)[:-1] > 0


def deduplicated_digests(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed and the SHA-256 of the words that stay, joined by spaces."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, digests = [], [], []
            for text, spans in zip(batch.column("text").cast(pa.large_binary()), batch.column("spans")):
                words = (text.as_py() or b"").split()
                gone = covered(spans, len(words))
                total.append(len(words))
                removed.append(int(gone.sum()))
                if removed[-1]:
                    words = [w for w, cut in zip(words, gone) if not cut]
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.int64()),
                                              pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256"])

    joined = keyed(docs).join(repeated_windows(docs, window), KEY, "left").select("doc_id", "text", "spans")
    return on_workers(joined, digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
