"""Repeated passages from a sparse suffix array.

Only suffixes that start at minimisers are kept: of each window, the position whose gram
hash is the smallest, chosen by content, so equal windows keep the same one. Suffixes are sorted
over the cluster by their words. Neighbours are compared: how far the words after the seed
match says which windows around it can repeat at all. Each of these is extended left and right to
its full length. Equal windows, sorted by doc_id, then lie side by side as well: all but those of the
first document repeat it. Stretches that recur within a text, as where one word or phrase is said over
and over, are compared once; what is found in one holds for the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.jobs import KEY, dropped, keyed, on_workers, stored, text_key
from isobar.llm.substring_dedup import covered
from isobar.llm.words import blocks, grams, mix, sliding, within

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Low bits of a gram hash that give way to its position, so that the smallest of equal hashes is the leftmost.
_PLACE = np.uint64((1 << 28) - 1)
SEED = f"doc_id long, {KEY} long, seed long, start int, low int, high int"
SUFFIX = f"seed long, after binary, doc_id long, start int, before binary, {KEY} long, low int, high int"
WINDOW = f"window long, doc_id long, {KEY} long, start int"


def _minimisers(texts: DataFrame, seed_words: int, length: int) -> DataFrame:
    """The seed of every window of ``length`` words: ``low`` to ``high`` words lie before it in the windows that chose it.

    Seeds of one text whose windows are the same words give one row, the first; ``again`` has the starts of the others.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), lower=False):
                hashes = grams(block.hashes, seed_words)
                at = within(block, length)
                if not len(at):
                    continue
                ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
                seeds = (sliding(ranked, length - seed_words + 1)[at] & _PLACE).astype(np.int64)
                first = np.flatnonzero(np.concatenate(([True], seeds[1:] != seeds[:-1])))
                last = np.concatenate((first[1:], [len(at)])) - 1
                chosen = seeds[first]
                rows = block.owners()[chosen]
                start = (chosen - block.offsets[rows - block.first]).astype(np.int32)
                windows = grams(block.hashes, length)
                same = mix(mix(windows[at[first]] + rows.astype(np.uint64)) + windows[at[last]] + (last - first).astype(np.uint64))
                _, index, inverse = np.unique(same, return_index=True, return_inverse=True)
                leader = index[inverse]
                leads = leader == np.arange(len(leader))
                others = np.flatnonzero(~leads)
                others = others[np.argsort(leader[others], kind="stable")]
                ends = np.cumsum(np.bincount(leader)[np.flatnonzero(leads)] - 1)
                again = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(start[others]))
                taken = pa.array(rows[leads])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(taken), batch.column(KEY).take(taken), pa.array(hashes[chosen[leads]].view(np.int64)),
                     pa.array(start[leads]), *(pa.array((chosen - x)[leads].astype(np.int32)) for x in (at[last], at[first])), again],
                    ["doc_id", KEY, "seed", "start", "low", "high", "again"])

    return on_workers(texts, choose, SEED + ", again array<int>")


def _of_several_documents(starts: DataFrame) -> DataFrame:
    """The rows whose seed more than one document has.

    Rows are sorted by seed and doc_id over all tasks, so a seed in very many documents spreads over several. A task keeps the
    seeds that it begins and ends with, as another may hold the rest of them; one kept in vain repeats nothing later on.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = waiting = None  # the last seed that is kept, and the rows of one that has a single document so far
        for batch in batches:
            if not batch.num_rows:
                continue
            if waiting is not None:
                batch = pa.concat_batches([waiting, batch])
            seeds, docs = (batch.column(c).to_numpy() for c in ("seed", "doc_id"))
            known = seeds[0] if known is None else known
            first = np.flatnonzero(np.concatenate(([True], seeds[1:] != seeds[:-1])))
            end = np.concatenate((first[1:], [len(seeds)]))
            several = (docs[first] != docs[end - 1]) | (seeds[first] == known)
            known, waiting = (seeds[-1], None) if several[-1] else (known, batch.slice(first[-1]))
            yield batch.filter(pa.array(np.repeat(several, end - first)))
        if waiting is not None:
            yield waiting

    order = ["seed", "doc_id"]
    return on_workers(starts.repartitionByRange(*order).sortWithinPartitions(*order), keep, SEED)


def _suffixes(texts: DataFrame, starts: DataFrame, seed_words: int, context: int) -> DataFrame:
    """Each kept suffix with the words that its windows have after its seed and, nearest first, before it (32 bits a word)."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), lower=False):
                words = block.hashes.astype(np.uint32)
                for row, begin, _ in block.documents():
                    found = batch.column("seeds")[row].values
                    start, low, high = (found.field(c).to_numpy() for c in ("start", "low", "high"))
                    at = start + begin
                    yield pa.RecordBatch.from_arrays(
                        [found.field("seed"),
                         pa.array([words[p:q].tobytes() for p, q in zip(at + seed_words, at + seed_words + context - low)], pa.binary()),
                         pa.repeat(batch.column("doc_id")[row], len(at)), found.field("start"),
                         pa.array([words[q:p][::-1].tobytes() for p, q in zip(at, at - high)], pa.binary()),
                         pa.repeat(batch.column(KEY)[row], len(at)), found.field("low"), found.field("high")],
                        ["seed", "after", "doc_id", "start", "before", KEY, "low", "high"])

    lists = starts.groupBy(KEY).agg(F.collect_set(F.struct("seed", "start", "low", "high")).alias("seeds"))
    return on_workers(texts.join(lists, KEY), describe, SUFFIX)


def _words(values: pa.Array, context: int) -> np.ndarray:
    """A column of word sequences as a table, filled up with -1."""
    sizes = np.array([v.as_buffer().size // 4 for v in values], np.int64)
    out = np.full((len(sizes), context), -1, np.int64)
    out[np.arange(context) < sizes[:, None]] = np.frombuffer(b"".join(values.to_pylist()), np.uint32)
    return out


def _reach(seeds: np.ndarray, after: np.ndarray) -> np.ndarray:
    """How many words after its seed each suffix shares with a neighbour (-1: not even the seed).

    The first and last suffix of a batch may have a neighbour elsewhere and count as sharing all.
    """
    common = np.logical_and.accumulate((after[1:] == after[:-1]) & (after[1:] >= 0), axis=1).sum(axis=1)
    common = np.where(seeds[1:] == seeds[:-1], common, -1)
    full = [after.shape[1]]
    return np.maximum(np.concatenate((full, common)), np.concatenate((common, full)))


def _windows(batch: pa.RecordBatch, context: int) -> pa.RecordBatch:
    """The windows around sorted suffixes that can repeat, each as a hash of all its words."""
    before, after = (_words(batch.column(c), context) for c in ("before", "after"))
    seeds, start, low, high = (batch.column(c).to_numpy() for c in ("seed", "start", "low", "high"))
    lead = np.arange(context + 1)
    chosen = (lead >= np.maximum(low, context - _reach(seeds, after))[:, None]) & (lead <= high[:, None])
    rows, lead = np.nonzero(chosen)
    place = np.arange(context, dtype=np.uint64) << np.uint64(32)
    left, right = (np.pad(np.cumsum(mix(side.astype(np.uint64) + place), axis=1), ((0, 0), (1, 0))) for side in (before, after))
    hashes = mix(mix(left[rows, lead] + seeds.view(np.uint64)[rows]) + right[rows, context - lead])
    at = pa.array(rows)
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column("doc_id").take(at), batch.column(KEY).take(at),
                                       pa.array((start[rows] - lead).astype(np.int32))], ["window", "doc_id", KEY, "start"])


def _later_holders(windows: DataFrame) -> DataFrame:
    """The windows that a smaller doc_id (``source``) has too: doc_id, _text_key, start, source.

    Windows are sorted by hash and doc_id over all tasks, so one in very many documents spreads over several. A task
    knows the first document of every window but the one that it begins with. Of that one, only the rows of the task's own
    first document are open. They are compared with the first documents of the tasks before.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun = last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            window, doc = (batch.column(c).to_numpy() for c in ("window", "doc_id"))
            if last is None:
                begun, last = window[0], (window[0], doc[0])
            fresh = np.concatenate(([window[0] != last[0]], window[1:] != window[:-1]))
            group = np.maximum.accumulate(np.where(fresh, np.arange(len(doc)), -1))
            source = np.where(group >= 0, doc[group], last[1])
            last = window[-1], source[-1]
            for rows, opened in ((doc > source, False), ((window == begun) & (doc == source), True)):
                part = batch.filter(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(source[rows], mask=np.full(int(rows.sum()), opened))],
                                                 [*part.schema.names, "source"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last[0]]), pa.array([last[1]]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()),
                                              pa.nulls(1, pa.int64())], [*batch.schema.names, "source"])

    order = ["window", "doc_id"]
    judged = stored(on_workers(windows.repartitionByRange(*order).sortWithinPartitions(*order), judge, WINDOW + ", source long"), "judged-windows")
    borders = judged.where("source is null").drop("source")
    first = borders.groupBy("window").agg(F.min("doc_id").alias("source"))
    late = borders.where("start is not null").join(first, "window").where("doc_id > source")
    columns = ["doc_id", KEY, "start", "source"]
    return judged.where("source is not null").select(*columns).union(late.select(*columns))


def _everywhere(found: np.ndarray, repeats: pa.StructArray) -> np.ndarray:
    """The sorted starts of the windows ``found`` in one text, and of the same windows around the seeds in ``repeats``."""
    starts = [found]
    first, last = (np.searchsorted(found, repeats.field("start").to_numpy() - repeats.field(c).to_numpy() + past) for c, past in (("high", 0), ("low", 1)))
    for i in np.flatnonzero(first < last):
        moved = repeats.field("again")[i].values.to_numpy() - repeats.field("start")[i].as_py()
        starts.append(np.add.outer(found[first[i]:last[i]], moved).ravel())
    return np.unique(np.concatenate(starts))


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Passages of at least ``length`` words that a document with a smaller doc_id holds too.

    One row for each text that repeats something: doc_id, _text_key, spans (start, end word positions of the longest
    stretches) and sources (doc_ids that hold parts of them). Words are compared as written and cut
    at ASCII white space. Texts shorter than ``length``, null texts and rows without an id take no part;
    repeated rows of one doc_id give one row.
    """
    seed_words = length // 2
    context = length - seed_words
    texts = keyed(docs).where("doc_id is not null")
    starts = stored(_minimisers(texts, seed_words, length), "minimisers")
    repeats = stored(starts.where(F.size("again") > 0).drop("seed"), "repeats")
    suffixes = stored(_suffixes(texts, _of_several_documents(starts.drop("again")), seed_words, context), "suffixes")
    dropped(starts)

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                yield _windows(batch.slice(first, 4096), context)

    order = ["seed", "after"]
    windows = stored(on_workers(suffixes.repartitionByRange(*order, "doc_id").sortWithinPartitions(*order), around, WINDOW), "windows")
    dropped(suffixes)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for starts, again in zip(batch.column("starts"), batch.column("repeats")):
                at = starts.values.to_numpy()
                if again.is_valid:
                    at = _everywhere(at, again.values)
                new = np.flatnonzero(np.concatenate(([True], at[1:] > at[:-1] + length)))
                ends = at[np.concatenate((new[1:], [len(at)])) - 1] + length
                spans.append([{"start": a, "end": b} for a, b in zip(at[new].tolist(), ends.tolist())])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column(KEY), pa.array(spans, kind), batch.column("sources")],
                                             ["doc_id", KEY, "spans", "sources"])

    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    found = (_later_holders(windows).groupBy("doc_id", KEY)
             .agg(F.array_sort(F.collect_set("start")).alias("starts"), F.array_sort(F.collect_set("source")).alias("sources")))
    again = repeats.groupBy("doc_id", KEY).agg(F.collect_set(F.struct("start", "low", "high", "again")).alias("repeats"))
    found = found.join(again, ["doc_id", KEY], "left")
    passages = stored(on_workers(found, joined, f"doc_id long, {KEY} long, spans array<struct<start:int,end:int>>, sources array<long>"), "passages")
    dropped(windows)
    dropped(repeats)
    return passages


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the words in ``passages`` (_text_key, spans); a text left without words is dropped.

    Untouched texts stay as they are, null and blank ones too. n_chars, where present, follows the text.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = [], []
            for text, spans in zip(batch.column("text").cast(pa.large_binary()), batch.column("_spans")):
                text = text.as_py()
                if spans.is_valid:
                    words = [m.start() for m in _WORD.finditer(text)] + [len(text)]
                    kept = np.flatnonzero(~covered(spans, len(words) - 1))
                    text = text[:words[0]] + b"".join(text[words[i]:words[i + 1]] for i in kept)
                    keep.append(bool(len(kept)))
                else:
                    keep.append(True)
                texts.append(text)
            columns = list(batch.columns[:-1])
            columns[batch.schema.get_field_index("text")] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1]).filter(pa.array(keep, pa.bool_()))

    names = docs.columns
    spans = passages.select(F.col(KEY), F.col("spans").alias("_spans"))
    joined = docs.withColumn(KEY, text_key()).join(spans, KEY, "left")
    left = on_workers(joined.select(*names, "_spans"), cut, docs.schema)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else left
