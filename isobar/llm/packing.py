"""Best-fit packing of tokenised documents into sequences of fixed length.

Workers tokenise the texts and cut long ones into pieces. Pieces and the gaps of open
sequences are handled in length classes, from long to short. In each superstep all
pieces of one length look for the smallest gap that holds them; the rank of a piece
within its class decides which of equal gaps it gets; gaps shrink, and the next class
follows. Only the number of pieces of each length (as many figures as a sequence has
tokens) is planned centrally. Ranks are counted and pieces placed on the cluster.
"""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.jobs import on_workers, stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Long runs of white space, in the characters that the split pattern counts as such.
BLANKS = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{1000,}")


@functools.lru_cache(maxsize=2)
def byte_bpe(definition: bytes) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE tokenizer file (JSON); ids equal those of the tokenizers library.

    In such files a token's id is its merge rank, and bytes that do not print are written as the
    characters from U+0100 on, in order.
    """
    model = json.loads(definition)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printed]
    as_byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(as_byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text. The split pattern cannot take very long white space, so such runs are encoded on their own.

    The pattern leaves the last blank before a word to what follows; the rest of the run is one part.
    """
    found, at = [], 0
    for run in BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        found += [encoder.encode_to_numpy(text[at:run.start()], allowed_special="all"), encoder._encode_single_piece(text[run.start():end])]
        at = end
    return np.concatenate([*found, encoder.encode_to_numpy(text[at:], allowed_special="all")]).astype("<u4")


def _pieces(docs: DataFrame, definition: bytes, end_id: int, size: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = byte_bpe(shared.value), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            rows: list[tuple] = []
            for row, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                ids = np.append(encoder.encode_to_numpy(text, allowed_special="all"), end_id).astype("<u4")
                start, piece = 0, 0
                while start < len(ids):
                    stop = start + ((len(ids) - start) % size or size)
                    rows.append((row, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes()), seen[stop - start]))
                    seen[stop - start] += 1
                    start, piece = stop, piece + 1
            columns = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)),
                 *map(pa.array, columns[2:]), pa.repeat(pa.scalar(task, pa.int32()), len(rows))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "seen", "task"])

    return on_workers(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")),
                      cut, "doc_id long, piece int, start long, length long, ids_crc32 long, seen long, task int")


def best_fit(counts: dict[int, int], size: int) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): from that rank on, pieces go to successive sequences."""
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    is_open = np.zeros(size + 1, bool)
    placed, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, count = 0, counts[length]
        while rank < count:
            fitting = np.flatnonzero(is_open[length:])
            if not len(fitting):
                new = -(-(count - rank) // (size // length))
                gaps[size].append((sequences, new))
                is_open[size] = True
                sequences += new
                continue
            gap = length + int(fitting[0])
            first, there = gaps[gap].pop()
            taken = min(there, count - rank)
            placed.append((length, rank, first, size - gap))
            if taken < there:
                gaps[gap].append((first + taken, there - taken))
            is_open[gap] = bool(gaps[gap])
            if gap > length:
                gaps[gap - length].append((first, taken))
                is_open[gap - length] = True
            rank += taken
    return np.array(placed, np.int64).reshape(-1, 4)


def packed(docs: DataFrame, tokenizer_path: str | None = None, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of at most ``size`` tokens.

    Texts are tokenised (null: empty) and closed with ``end_id``. Documents longer than a sequence are cut
    into full pieces behind a first one that holds the rest. Returns one row per piece: doc_id, piece,
    start, length, ids_crc32 (of its little-endian 32-bit ids), sequence_id and offset. Repeated rows and
    rows without an id are packed like others; other columns are ignored. The tokenizer file is read on the
    driver, from $TOKENIZER_DIR/byte_bpe_50k.json unless a path is given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        pieces = stored(_pieces(docs, file.read(), end_id, size), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("count"))
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    by_task = by_task.select("length", "task", earlier.alias("earlier"))
    plan = best_fit({r[0]: r[1] for r in pieces.groupBy("length").count().collect()}, size)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = shared.value
        keys = classes[:, 0]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.empty(len(length), np.int64)
            for value in np.unique(length):
                low, high = np.searchsorted(keys, value), np.searchsorted(keys, value, "right")
                rows = length == value
                at[rows] = low + np.searchsorted(classes[low:high, 1], rank[rows], "right") - 1
            sequence = classes[at, 2] + rank - classes[at, 1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(classes[at, 3])],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = pieces.join(by_task, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("seen")).alias("rank"))
    return on_workers(ranked, place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                     "sequence_id long, offset long")
