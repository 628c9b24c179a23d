"""Benchmark decontamination by winnowing.

Every window of ``WINDOW`` words is represented by the smallest hash among its
five-word grams, so neighbouring windows mostly share one fingerprint and any
shared span of a window's length is certain to share it. Documents keep the
fingerprints that may occur in the benchmark, according to a bitmap of fixed
size; the two sides are then joined, and each hit is extended to the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.jobs import KEY, keyed, on_workers, stored
from isobar.llm.words import ALPHANUMERIC, Block, blocks, grams, mix, sliding, within

WINDOW, GRAM = 10, 5
#: Bits of the fingerprint bitmap, as a power of two.
BITMAP_BITS = 24


def _fingerprints(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, fingerprint, hash of all its words) of each window of ``length`` words."""
    gram = min(GRAM, length)
    at = within(block, length)
    lowest = sliding(grams(block.hashes, gram), length - gram + 1)
    return at, mix(lowest[at] + np.uint64(length)), grams(block.hashes, length)[at]


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), letters=ALPHANUMERIC):
                sizes, owners = np.diff(block.offsets), block.owners()
                for length in np.unique(np.minimum(sizes[sizes > 0], window)):
                    at, prints, hashes = _fingerprints(block, int(length))
                    if length < window:
                        whole = sizes[owners[at] - block.first] == length
                        at, prints, hashes = at[whole], prints[whole], hashes[whole]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("item_id").take(pa.array(owners[at])), pa.array(prints.view(np.int64)),
                         pa.array(hashes.view(np.int64)), pa.array(np.full(len(at), length, np.int32))],
                        ["item_id", "fingerprint", "window", "length"])

    texts = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return on_workers(texts, cut, "item_id string, fingerprint long, window long, length int").distinct()


def _bitmap(windows: DataFrame) -> np.ndarray:
    """One bit per possible leading bits of a fingerprint; at most 2**(BITMAP_BITS - 6) rows reach the driver."""
    rows = (windows.groupBy(F.shiftrightunsigned("fingerprint", 70 - BITMAP_BITS).alias("word"))
            .agg(F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - BITMAP_BITS}) & 63 as int)))")
                 .alias("bits")).collect())
    bits = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    for word, value in rows:
        bits[word] = value
    return bits.view(np.uint64)


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the benchmark items whose word windows occur in it.

    Returns doc_id, _text_key, n_words, n_hit (words inside an occurring window), n_items, and item_ids
    (sorted strings). Words are lower-cased runs of ASCII letters, digits and all non-ASCII characters. An
    item with fewer words than a window is one window; null and wordless texts match nothing. Rows of
    ``docs`` are answered one by one, repeats and rows without an id included; other columns are ignored.
    """
    wanted = stored(_item_windows(items, window), "item-windows")
    lengths = sorted(r[0] for r in wanted.select("length").distinct().collect())
    known = docs.sparkSession.sparkContext.broadcast(_bitmap(wanted))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["start", "length", "fingerprint", "window"]
        for batch in batches:
            for block in blocks(batch.column("text"), letters=ALPHANUMERIC):
                found = []
                for length in lengths:
                    at, prints, hashes = _fingerprints(block, length)
                    word = known.value[(prints >> np.uint64(70 - BITMAP_BITS)).astype(np.int64)]
                    hit = (word >> (prints >> np.uint64(64 - BITMAP_BITS) & np.uint64(63))) & np.uint64(1) > 0
                    found.append((at[hit], np.full(hit.sum(), length), prints[hit].view(np.int64),
                                  hashes[hit].view(np.int64)))
                columns = [np.concatenate(c) if found else np.empty(0, np.int64)
                           for c in (zip(*found) if found else [()] * 4)]
                order = np.argsort(columns[0], kind="stable")
                columns = [c[order].astype(np.int64) for c in columns]
                ends = np.searchsorted(columns[0], block.offsets)
                rows = slice(block.first, block.first + len(ends) - 1)
                hits = pa.StructArray.from_arrays([pa.array(c) for c in columns], names)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], batch.column(KEY)[rows], pa.array(np.diff(block.offsets)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), hits)],
                    ["doc_id", KEY, "n_words", "hits"])

    schema = (f"doc_id long, {KEY} long, n_words long, "
              "hits array<struct<start:long, length:long, fingerprint:long, window:long>>")
    scanned = stored(on_workers(keyed(docs), scan, schema).withColumn("row", F.monotonically_increasing_id()),
                     "benchmark-scan")
    hits = scanned.where("size(hits) > 0").select("row", F.inline("hits"))
    same = ["fingerprint", "window", "length"]
    real = stored(hits.join(wanted.select(*same).distinct(), same), "benchmark-hits")
    covered = (real.select("row", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word"))
               .distinct().groupBy("row").agg(F.count("*").alias("n_hit")))
    named = (real.select("row", *same).distinct().join(wanted, same).select("row", "item_id").distinct()
             .groupBy("row").agg(F.array_sort(F.collect_list("item_id")).alias("item_ids")))
    return (scanned.drop("hits").join(covered.join(named, "row"), "row", "left")
            .select("doc_id", KEY, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
