"""Jaccard self-join on word shingles with adaptive multi-match prefixes.

Two sets whose similarity reaches the threshold share at least ``need`` shingles.
Under one global order their first ``n - need + m`` shingles then share at least
``m``. Most documents use m = 1. A document whose prefix holds frequent shingles
would meet many candidates, so its prefix is lengthened, and a pair of such
documents must share correspondingly more prefix shingles before it is compared.

Rare shingles come first in the order. Frequencies are estimated by one hashed
counting table of fixed size over all documents, so nothing that is broadcast
grows with the corpus; the order only has to be the same everywhere to be exact.

Large groups of near copies never form all pairs. Documents with equal sets are one
class. Each class is first compared with one hub, the set with the fewest rarer
shingles before a shared one: in a group of edited copies that is the original. Only
pairs that these links leave in different components are joined after that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.jobs import KEY, dropped, keyed, on_workers, stored
from isobar.llm.words import Block, blocks, grams, mix
from isobar.operators.graph import connected_components

#: Counters of the frequency table, as a power of two, and the slices in which tasks hand it in.
TABLE_BITS, SLICES = 22, 64
#: Most matches that a lengthened prefix asks for. Longer prefixes also share more, so more than two add candidates.
MOST_MATCHES = 2
#: Counters of a document's profile, which bounds the overlap of two sets from above.
PROFILE = 256


def shingle_sets(block: Block, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text; a shorter text is one shingle, an empty one has none."""
    hashes = grams(block.hashes, size)
    for row, start, end in block.documents():
        if end - start >= size:
            yield row, np.unique(hashes[start:end - size + 1])
        else:
            yield row, grams(block.hashes[start:end], end - start) if end > start else np.empty(0, np.uint64)


def _frequency_levels(texts: DataFrame, size: int) -> np.ndarray:
    """A level for each counter of the table: 0 for common load, then the magnitude of what exceeds it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen, held = np.zeros(1 << TABLE_BITS, np.int32), [], 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                seen.append((grams(block.hashes, size) >> np.uint64(64 - TABLE_BITS)).astype(np.int32))
                held += len(seen[-1])
                if held > len(table):
                    table += np.bincount(np.concatenate(seen), minlength=len(table)).astype(np.int32)
                    seen, held = [], 0
        if seen:
            table += np.bincount(np.concatenate(seen), minlength=len(table)).astype(np.int32)
        yield from _slices([pa.compress(part, "zstd", asbytes=True) for part in np.split(table, SLICES)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = pa.decompress(counts.as_buffer(), (1 << TABLE_BITS) // SLICES * 4, "zstd")
                parts[part] = parts.get(part, 0) + np.frombuffer(own, np.int32).astype(np.int64)
        for part, counts in parts.items():
            yield from _slices([counts.tobytes()], part)

    schema = "part int, counts binary"
    summed = on_workers(on_workers(texts.select("text"), count, schema).repartition(SLICES, "part"), add, schema)
    table = np.zeros((SLICES, (1 << TABLE_BITS) // SLICES), np.int64)
    for part, counts in summed.collect():
        table[part] += np.frombuffer(counts, np.int64)
    usual = float(np.median(table))
    excess = np.maximum(table.ravel() - usual - 4 * np.sqrt(usual) - 1, 0)
    return np.ceil(np.log2(excess + 1)).astype(np.uint8)


def _slices(arrays: list[bytes], first: int = 0) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_arrays([pa.array(range(first, first + len(arrays)), pa.int32()),
                                      pa.array(arrays, pa.binary())], ["part", "counts"])


def _described(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size, set id, profile, the prefix in order and the matches that it asks for."""
    levels = docs.sparkSession.sparkContext.broadcast(_frequency_levels(docs, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = levels.value
        for batch in batches:
            for block in blocks(batch.column("text")):
                count, ids, profiles, prefixes, matches = [], [], [], [], []
                for _, shingles in shingle_sets(block, size):
                    n = len(shingles)
                    need = -(-n * percent // 100)
                    load = level[(shingles >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
                    order = np.lexsort((shingles, load))
                    hot = int(load[order[n - need]]) if n else 0
                    asked = max(1, min(need, 1 + hot, MOST_MATCHES))
                    count.append(n)
                    with np.errstate(over="ignore"):
                        ids.append(int(mix(mix(shingles).sum(keepdims=True) + np.uint64(n)).view(np.int64)[0]))
                    bins = np.bincount((shingles & np.uint64(PROFILE - 1)).astype(np.int64), minlength=PROFILE)
                    profiles.append(bins.astype(np.uint8 if n < 256 else np.uint32).tobytes())
                    prefixes.append(shingles[order[:n - need + asked]].view(np.int64))
                    matches.append(asked)
                rows = slice(block.first, block.first + len(count))
                lengths = np.concatenate(([0], np.cumsum([len(p) for p in prefixes])))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[rows], batch.column(KEY)[rows], pa.array(count, pa.int64()),
                    pa.array(ids, pa.int64()), pa.array(profiles, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate(prefixes))),
                    pa.array(matches, pa.int32())],
                    ["doc_id", KEY, "n_shingles", "set_id", "profile", "prefix", "matches"])

    return on_workers(docs, describe, f"doc_id long, {KEY} long, n_shingles long, set_id long, profile binary, "
                                      "prefix array<long>, matches int")


def _similar(pairs: DataFrame, classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets reach the similarity: profiles first, then the sets themselves."""
    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def profile(value: pa.Scalar) -> np.ndarray:
            raw = value.as_buffer()
            return np.frombuffer(raw, np.uint8 if raw.size == PROFILE else np.uint32).astype(np.int64)

        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = profile(left), profile(right)
                shared = int(np.minimum(x, y).sum())
                keep.append(100 * shared >= percent * (int(x.sum()) + int(y.sum()) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                sets = [[s for block in blocks(part.column(side)) for _, s in shingle_sets(block, size)]
                        for side in ("left", "right")]
                for i, (x, y) in enumerate(zip(*sets)):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep[start + i] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    def attached(wanted: DataFrame, values: DataFrame) -> DataFrame:
        left, right = (values.toDF(end, side) for end, side in (("a", "left"), ("b", "right")))
        return wanted.join(left, "a").join(right, "b").select("a", "b", "left", "right")

    likely = stored(on_workers(attached(pairs, classes.select("set_id", "profile")), bounded, "a long, b long"),
                    "likely-pairs")
    members = likely.select(F.col("a").alias("set_id")).union(likely.select("b")).distinct()
    chosen = (classes.join(members, "set_id").select("set_id", KEY).join(texts.select(KEY, "text"), KEY)
              .select("set_id", "text").dropDuplicates(["set_id"]))
    chosen = stored(chosen, "pair-texts")
    return stored(on_workers(attached(likely, chosen), exact, "a long, b long"), "similar-pairs")


def _reachable(left: str, right: str, percent: int) -> str:
    """SQL condition: this shared shingle lies in the prefixes that two sets of these sizes need."""
    need = (f"(({percent} * ({left}.n_shingles + {right}.n_shingles) + {99 + percent}) div {100 + percent})")
    asked = f"least({left}.matches, {right}.matches)"
    return (f"{left}.place <= {left}.n_shingles - {need} + {asked} and "
            f"{right}.place <= {right}.n_shingles - {need} + {asked}")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, _text_key, n_shingles, component_id and group_id for every row of ``docs`` (doc_id, text).

    Words are lower-cased (A-Z) and cut at ASCII white space. Two documents are linked when their
    distinct shingles have a Jaccard similarity of at least ``percent`` / 100; the component is the
    smallest doc_id reachable by links. A text with fewer words than a shingle is one shingle. Null and
    blank texts have none and link with nothing. Repeated rows get equal results; a component that
    consists only of rows without an id has a null component. ``group_id`` tells components apart
    also where ids are null or repeated; it is null only for texts without words. Other columns are ignored.
    """
    texts = keyed(docs)
    described = stored(_described(texts, shingle_words, percent), "shingle-prefixes")
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", KEY, "n_shingles", "matches", "profile", "prefix"))
    classes = stored(described.where("n_shingles > 0").groupBy("set_id").agg(best.alias("best"))
                     .select("set_id", "best.*").drop("col1"), "shingle-classes")
    # the classes hold one prefix for each set; those of the single documents would only fill the disk from here on
    owners = stored(described.select("doc_id", KEY, "n_shingles", "set_id"), "shingle-sets")
    dropped(described)

    places = classes.select("set_id", "n_shingles", "matches", F.posexplode("prefix").alias("place", "shingle"))
    places = places.withColumn("place", F.col("place") + 1)
    hubs = (places.groupBy("shingle").agg(F.count("*").alias("sets"),
                                          F.min(F.struct("place", "n_shingles", "set_id", "matches")).alias("hub"))
            .where("sets > 1").drop("sets"))
    shared = stored(places.join(hubs, "shingle"), "shared-shingles")
    first = (shared.alias("p").where(f"set_id != hub.set_id and {_reachable('p', 'p.hub', percent)}")
             .groupBy("set_id", F.col("hub.set_id").alias("hub_id")).agg(F.count("*").alias("found"))
             .groupBy(F.col("set_id").alias("b")).agg(F.max_by("hub_id", F.struct("found", "hub_id")).alias("a")).select("a", "b"))
    links = _similar(first, classes, texts, shingle_words, percent)

    joined = connected_components(links)
    hub_parts = joined.toDF("hub_id", "hub_part")
    parts = (shared.withColumn("hub_id", F.col("hub.set_id")).drop("hub")
             .join(joined.toDF("set_id", "part"), "set_id", "left").join(hub_parts, "hub_id", "left")
             .withColumn("part", F.coalesce("part", "set_id"))
             .withColumn("hub_part", F.coalesce("hub_part", "hub_id")))
    parts = stored(parts, "shingle-parts")
    dropped(shared)
    # of two sets in different parts at least one is outside the hub's part
    outside = parts.where("part != hub_part").alias("x")
    rest = (outside.join(parts.alias("y"), F.expr(
                "x.shingle = y.shingle and x.part != y.part and (y.part = y.hub_part or x.set_id < y.set_id) and "
                + _reachable("x", "y", percent)))
            .groupBy(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
            .agg(F.count("*").alias("found"), F.min(F.least("x.matches", "y.matches")).alias("asked"))
            .where("found >= asked").select("a", "b"))
    links = links.union(_similar(rest, classes, texts, shingle_words, percent))

    members = (classes.select("set_id", F.col("doc_id").alias("lowest"))
               .join(connected_components(links).toDF("set_id", "part"), "set_id"))
    lowest = members.groupBy("part").agg(F.min("lowest").alias("component_id"))
    found = members.join(lowest, "part").select("set_id", "component_id", "part")
    alone = classes.select("set_id", F.col("doc_id").alias("lowest"))
    found = alone.join(found, "set_id", "left").select("set_id", F.coalesce("component_id", "lowest").alias("component_id"),
                                                       F.coalesce("part", "set_id").alias("group_id"))
    return (owners.join(stored(found, "set-components"), "set_id", "left")
            .select("doc_id", KEY, "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id"), "group_id"))
