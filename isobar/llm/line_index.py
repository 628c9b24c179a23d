"""Removal of repeated lines, kept reversible: documents can be added to an index of lines and deleted again.

Exact tables hold which document has which line (``references``) and, for each line, the number
of references with the first and last doc_id (``counts``). In front of them stands a cuckoo
filter for each shard of lines. It holds a line once, or twice when several documents have it, so
only lines that it may know are looked up when documents come in, and only lines that it
may hold twice when documents are cleaned. A look-up decides; the filter only spares some.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm import cuckoo
from isobar.llm.jobs import KEY, keyed, on_workers, stored
from isobar.session import ship_package

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINE = ["line", "check"]
REFERENCES = f"line long, check long, doc_id long, {KEY} long, places array<int>"
COUNTS = "line long, check long, refs long, first long, last long"


@dataclass(frozen=True)
class LineIndex:
    """Stored tables of one state. Changes give a new index; the old one stays valid, so a failed change loses nothing."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int = 1


def empty_index(spark: SparkSession) -> LineIndex:
    return LineIndex(*(spark.createDataFrame([], s) for s in (REFERENCES, COUNTS, "shard int, filter binary")))


def line_key(line: Column) -> Column:
    """A line without blanks around it and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    plain = F.octet_length(bare) == F.char_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _lines(docs: DataFrame, least: int) -> DataFrame:
    """Which text has which line where: two 64-bit hashes stand for a line of at least ``least`` characters."""
    lines = keyed(docs).where("doc_id is not null").select("doc_id", KEY, F.posexplode(F.split("text", "\n")).alias("place", "text"))
    lines = lines.select("doc_id", KEY, "place", line_key(F.col("text")).alias("text")).where(F.char_length("text") >= least)
    return (lines.select(F.xxhash64("text").alias("line"), F.xxhash64(F.lit("check"), "text").alias("check"), "doc_id", KEY, "place")
            .groupBy(*LINE, "doc_id", KEY).agg(F.sort_array(F.collect_set("place")).alias("places")))


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy(*LINE).agg(F.count("*").alias("refs"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*LINE).agg(F.sum("refs").alias("refs"), F.min("first").alias("first"), F.max("last").alias("last"))


def _copies() -> Column:
    """How often the filter holds a line."""
    return F.when(F.col("first") < F.col("last"), 2).otherwise(1)


def _by_shard(lines: DataFrame, index: LineIndex, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``function(lines, filter)`` for each shard; lines are distinct, so a shard has about ``cuckoo.KEYS`` of them at most."""
    ship_package(lines.sparkSession)
    shard = F.pmod("line", F.lit(index.shards)).cast("int")
    return lines.withColumn("shard", shard).groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInArrow(function, schema)


def _known(lines: DataFrame, index: LineIndex, copies: int) -> DataFrame:
    """The lines that the filters may hold ``copies`` times."""
    def ask(lines: pa.Table, held: pa.Table) -> pa.Table:
        found = lines.select(LINE)
        if not held.num_rows:
            return found.slice(0, 0)
        table = cuckoo.load(held.column("filter")[0].as_py())
        return found.filter(pa.array(cuckoo.copies(table, found.column("line").to_numpy()) >= copies))

    return _by_shard(lines.select(*LINE), index, ask, "line long, check long")


def _refiltered(changes: DataFrame, index: LineIndex) -> DataFrame:
    """The filters after each line in ``changes`` got ``more`` copies (fewer where below 0)."""
    def change(lines: pa.Table, held: pa.Table) -> pa.Table:
        table = cuckoo.load(held.column("filter")[0].as_py() if held.num_rows else None)
        shard = (held if held.num_rows else lines).column("shard")[0].as_py()
        keys, more = (lines.column(c).to_numpy() for c in ("line", "more"))
        cuckoo.remove(table, np.repeat(keys, np.maximum(-more, 0)))
        cuckoo.add(table, np.repeat(keys, np.maximum(more, 0)))
        return pa.table({"shard": pa.array([shard], pa.int32()), "filter": pa.array([table.tobytes()], pa.binary())})

    return stored(_by_shard(changes.select("line", "more"), index, change, "shard int, filter binary"), "line-filters")


def _with_room(index: LineIndex, lines: int) -> LineIndex:
    """The index with enough shards for so many more lines; if it has to grow, its filters are made anew from the counts."""
    shards, lines = index.shards, lines + index.counts.count()
    while lines > shards * cuckoo.KEYS:
        shards *= 2
    if shards == index.shards:
        return index
    index = replace(index, filters=index.filters.limit(0), shards=shards)
    return replace(index, filters=_refiltered(index.counts.withColumn("more", _copies()), index))


def inserted(index: LineIndex, docs: DataFrame, least: int = 10) -> LineIndex:
    """The index with the lines of ``docs``, which must be new to it. Lines under ``least`` characters are not indexed.

    Null and empty texts and rows without a doc_id have no lines here; repeated rows count once.
    """
    new = stored(_lines(docs, least), "line-references")
    came = stored(_counted(new), "line-counts")
    index = _with_room(index, came.count())
    asked = stored(_known(came, index, 1), "known-lines")
    old = stored(index.counts.join(asked, LINE, "left_semi"), "old-counts")
    both = _summed(old.union(came.join(old, LINE, "left_semi")))
    unchanged = index.counts.join(old, LINE, "left_anti")
    counts = stored(unchanged.union(came.join(old, LINE, "left_anti")).union(both), "line-counts")
    before = old.select(*LINE, _copies().alias("copies"))
    changes = (counts.join(came.select(*LINE), LINE, "left_semi").join(before, LINE, "left")
               .withColumn("more", _copies() - F.coalesce("copies", F.lit(0))))
    return replace(index, references=index.references.union(new), counts=counts, filters=_refiltered(changes, index))


def deleted(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index without the documents whose doc_id is in ``docs``, as if they had never been added."""
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    left = stored(index.references.join(ids, "doc_id", "left_anti").select(*index.references.columns), "line-references")
    touched = stored(_counted(index.references.join(ids, "doc_id", "left_semi")).select(*LINE), "touched-lines")
    still = stored(_counted(left.join(touched, LINE, "left_semi")), "recounted-lines")
    now = still.select(*LINE, _copies().alias("copies"))
    changes = (index.counts.join(touched, LINE, "left_semi").join(now, LINE, "left")
               .withColumn("more", F.coalesce("copies", F.lit(0)) - _copies()))
    counts = stored(index.counts.join(touched, LINE, "left_anti").union(still), "line-counts")
    return replace(index, references=left, counts=counts, filters=_refiltered(changes, index))


def deduplicated(index: LineIndex, docs: DataFrame) -> DataFrame:
    """``docs``, all of them in the index, without lines that an indexed document with a smaller doc_id has.

    Returns doc_id, text, n_lines (before) and n_dropped. A document keeps all copies of a line that it has first.
    Null texts stay null and count as one empty line; rows without a doc_id stay whole.
    """
    texts = keyed(docs)
    asked = index.references.join(texts.select(KEY), KEY, "left_semi")
    maybe = _known(asked.select(*LINE).distinct(), index, 2)
    shared = stored(index.counts.join(maybe, LINE, "left_semi").where("first < last"), "shared-lines")
    later = asked.join(shared.select(*LINE, "first"), LINE).where("doc_id > first")
    gone = later.groupBy(KEY).agg(F.flatten(F.collect_list("places")).alias("gone"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, dropped = [], [], []
            for text, places in zip(batch.column("text").cast(pa.large_binary()), batch.column("gone")):
                text = text.as_py()
                total.append(1 if text is None else text.count(b"\n") + 1)
                places = set(places.as_py() or ())
                dropped.append(len(places))
                if places:
                    text = b"\n".join(line for i, line in enumerate(text.split(b"\n")) if i not in places)
                kept.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()),
                 pa.array(dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])

    joined = texts.join(gone, KEY, "left").select("doc_id", "text", "gone")
    return on_workers(joined, cut, "doc_id long, text string, n_lines long, n_dropped long")
