"""Ranked lexical search of a set of query items over all documents, as blocked matrix products.

A first pass keeps, for each document, how often it has the terms that items ask for. From the
corpus counts follow each term's weight and a document's impact for it, both whole
numbers. Scores are then products of dense float64 tiles: documents by terms, times terms by
items. A tile has few enough terms that no sum reaches 2**53, so every score is exact. Each
task keeps the best documents of every item, and Spark ranks those of all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.jobs import on_workers, stored
from isobar.llm.words import ALPHANUMERIC, blocks

#: Terms of items that are searched for in one pass over the documents (8 MB of hashes); more items take more passes.
PASS_TERMS = 1 << 20
#: Sizes of a tile. Weights stay under 2**16 and impacts under 2**20, so 4096 products stay under 2**48.
TILE_DOCS, TILE_TERMS, TILE_ITEMS = 1024, 4096, 128


def _item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of each item as 64-bit hashes; items without a term are left out."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), letters=ALPHANUMERIC):
                terms = [np.unique(block.hashes[begin:end]).view(np.int64) for _, begin, end in block.documents()]
                rows = batch.slice(block.first, len(terms))
                yield pa.RecordBatch.from_arrays([rows.column("item_id"), pa.array(terms, pa.list_(pa.int64()))], ["item_id", "terms"])

    texts = items.select("item_id", F.col("text").cast("string").alias("text")).distinct()
    kind = items.schema["item_id"].dataType.simpleString()
    return stored(on_workers(texts, read, f"item_id {kind}, terms array<long>").where("size(terms) > 0")
                  .withColumn("item", F.monotonically_increasing_id()), "item-terms")


def _passes(items: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """(item, terms) in groups of about PASS_TERMS terms, read from the stored items as they are needed."""
    group, size = [], 0
    for row in items.select("item", "terms").toLocalIterator():
        group.append((row.item, np.array(row.terms, np.int64)))
        size += len(row.terms)
        if size >= PASS_TERMS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _term_counts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Each document's number of terms, and how often it has which of the ``wanted`` ones (numbers in that sorted array)."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for batch in batches:
            for block in blocks(batch.column("text"), letters=ALPHANUMERIC):
                hashes = block.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[at] == hashes
                rows = block.owners()[known] - block.first
                pairs, times = np.unique(rows * len(terms) + at[known], return_counts=True)
                docs_in = len(block.offsets) - 1
                bounds = pa.array(np.searchsorted(pairs, np.arange(docs_in + 1) * len(terms)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, docs_in), pa.array(np.diff(block.offsets).astype(np.int64)),
                     pa.ListArray.from_arrays(bounds, pa.array((pairs % len(terms)).astype(np.int32))),
                     pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32)))],
                    ["doc_id", "n_terms", "terms", "times"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return on_workers(texts, count, "doc_id long, n_terms long, terms array<int>, times array<int>").where("n_terms > 0")


def _weights(counts: DataFrame, documents: int, terms: int) -> np.ndarray:
    found = np.zeros(terms, np.int64)
    for term, holders in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        found[term] = holders
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in found], np.int64)


def _tiles(items: list[tuple[int, np.ndarray]], wanted: np.ndarray, weights: np.ndarray) -> Iterator[tuple]:
    """(first item, number of items, [(terms, weight of each term in each item)]): only terms that these items have."""
    for first in range(0, len(items), TILE_ITEMS):
        terms = [np.searchsorted(wanted, t) for _, t in items[first:first + TILE_ITEMS]]
        used = np.unique(np.concatenate(terms))
        parts = []
        for at in range(0, len(used), TILE_TERMS):
            part = used[at:at + TILE_TERMS]
            table = np.zeros((len(part), len(terms)))
            for item, own in enumerate(terms):
                place = np.flatnonzero(np.isin(part, own, assume_unique=True))
                table[place, item] = weights[part[place]]
            parts.append((part, table))
        yield first, len(terms), parts


def _best(found: list[np.ndarray], top: int) -> np.ndarray:
    """The ``top`` rows (item, score, doc_id) of each item; equal scores by ascending doc_id."""
    rows = np.concatenate(found, axis=1)
    rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
    starts = np.searchsorted(rows[0], rows[0])
    return rows[:, np.arange(rows.shape[1]) - starts < top]


def _scored(counts: DataFrame, items: list[tuple[int, np.ndarray]], wanted: np.ndarray, weights: np.ndarray,
            documents: int, length: int, top: int) -> DataFrame:
    """The best documents of every item in each task."""
    shared = counts.sparkSession.sparkContext.broadcast((list(_tiles(items, wanted, weights)), np.array([i for i, _ in items], np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, numbers = shared.value
        least = np.ones(len(numbers), np.int64)  # what a document must reach to be among the best so far
        best = [np.empty((3, 0), np.int64)]
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCS):
                part = batch.slice(start, TILE_DOCS)
                ids, n = part.column("doc_id").to_numpy(), part.column("n_terms").to_numpy()
                terms, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                rows = np.repeat(np.arange(len(ids)), part.column("terms").value_lengths().to_numpy())
                norm = np.array([10 + 90 * int(x) * documents // length for x in n], np.int64)
                impact = 1_000_000_000 * times // (1000 * times + 8 * norm[rows])
                for first, width, parts in tiles:
                    scores = np.zeros((len(ids), width), np.int64)
                    for used, table in parts:
                        column = np.full(len(wanted), -1)
                        column[used] = np.arange(len(used))
                        own = column[terms] >= 0
                        tile = np.zeros((len(ids), len(used)))
                        tile[rows[own], column[terms[own]]] = impact[own]
                        scores += (tile @ table).astype(np.int64)
                    doc, item = np.nonzero(scores >= least[first:first + width])
                    best.append(np.stack((item + first, scores[doc, item], ids[doc])))
                best = [_best(best, top)]
                full = np.flatnonzero(np.bincount(best[0][0], minlength=len(numbers)) >= top)
                least[full] = best[0][1][np.searchsorted(best[0][0], full, "right") - 1]
        item, scores, ids = best[0]
        yield pa.RecordBatch.from_arrays([pa.array(numbers[item]), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    return on_workers(counts, score, "item long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of each item (item_id, text) by score: item_id, rank from 1, doc_id and score above 0.

    Terms are runs of ASCII letters and digits and of all other non-ASCII characters; only A-Z are lower-cased. Rare
    terms weigh more, repeats count less and less, and long documents are held back. Equal scores rank by
    ascending doc_id. Documents without an id or a term (null, empty) take no part; repeated rows are documents of
    their own. Equal items count once; different texts under one item_id, null included, are ranked apart.
    """
    asked = _item_terms(items)
    found = None
    for group in _passes(asked):
        wanted = np.unique(np.concatenate([terms for _, terms in group]))
        counts = stored(_term_counts(docs, wanted), "term-counts")
        documents, length = counts.agg(F.count("*"), F.sum("n_terms")).first()
        if not documents:
            break
        part = stored(_scored(counts, group, wanted, _weights(counts, documents, len(wanted)), documents, length, top), "best-documents")
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
