"""Vectorised word hashing for Arrow batches of texts.

The text jobs compare word sequences, so each document becomes an array of
64-bit word hashes inside a task. A block of texts is hashed at once with numpy:
no Python code runs per word. Blocks are bounded in bytes, so the arrays stay
small however many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; one longer text forms a block of its own.
BLOCK_BYTES = 2 << 20
#: Bytes of words that are summed up at once, few enough for a processor's cache.
_PIECE_BYTES = 1 << 15

_BYTES = np.arange(256)
_LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words cut at ASCII white space, and of words made of ASCII letters, digits and all non-ASCII characters.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
ALPHANUMERIC = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (
    (_BYTES >= 65) & (_BYTES <= 90))

_BYTE_BASE = 0x9E3779B97F4A7C15
_BYTE_INVERSE = pow(_BYTE_BASE, -1, 1 << 64)
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64; the longest table so far is kept."""
    table = _powers.get(base)
    if table is None or len(table) < count:
        steps = np.full(max(count, 1024), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:count]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so every bit of a hash depends on all bits of its input."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class Block:
    """The words of the texts ``first .. first + len(offsets) - 2`` of a batch, one after another."""

    first: int
    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def documents(self) -> Iterator[tuple[int, int, int]]:
        """(row in the batch, first word, end word) of each text."""
        for i in range(len(self.offsets) - 1):
            yield self.first + i, int(self.offsets[i]), int(self.offsets[i + 1])

    def owners(self) -> np.ndarray:
        """The row in the batch of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets)) + self.first


def blocks(texts: pa.Array, lower: bool = True, letters: np.ndarray = NOT_SPACE,
           block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Hash the words of every text (null counts as empty); ``letters`` marks the bytes that words consist of."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else None
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1)
        last = min(last, len(texts))
        size = int(bounds[last] - bounds[first])
        data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(bounds[first])) if size else np.empty(0, np.uint8)
        yield _hashed(first, data, bounds[first:last + 1] - bounds[first], lower, letters)
        first = last


def _translated(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``table[data]`` for bytes and a table of 256 one-byte values, in half the time."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def _hashed(first: int, data: np.ndarray, bounds: np.ndarray, lower: bool, letters: np.ndarray) -> Block:
    inside = _translated(data, letters)
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    if not len(starts):
        return Block(first, np.empty(0, np.uint64), np.zeros(len(bounds), np.int64), starts, ends, data)
    sums = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        begin = int(starts[a])
        b = max(a + 1, int(np.searchsorted(ends, begin + _PIECE_BYTES, "right")))
        size = int(ends[b - 1]) - begin
        total = np.zeros(size + 1, np.uint64)
        piece = data[begin:begin + size]
        codes = (_translated(piece, _LOWERED) if lower else piece).astype(np.uint64) + np.uint64(1)
        np.cumsum(codes * powers(_BYTE_BASE, size), out=total[1:])
        places = starts[a:b] - begin
        sums[a:b] = (total[ends[a:b] - begin] - total[places]) * powers(_BYTE_INVERSE, _PIECE_BYTES)[places]
        a = b
    hashes = mix(sums + (ends - starts).astype(np.uint64))
    return Block(first, hashes, np.searchsorted(starts, bounds), starts, ends, data)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words, by its first word (runs over text boundaries included)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    if size <= 8:
        total = np.zeros(count, np.uint64)
        for i, factor in enumerate(powers(_WORD_BASE, size)):
            total += hashes[i:i + count] * factor
        return mix(total)
    inverse = pow(_WORD_BASE, -1, 1 << 64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers(_WORD_BASE, len(hashes)))))
    return mix((sums[size:] - sums[:-size]) * powers(inverse, count))


def sliding(values: np.ndarray, width: int, lowest: bool = True) -> np.ndarray:
    """The lowest (or highest) of each run of ``width`` values, by its first value."""
    choose = np.minimum if lowest else np.maximum
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


def within(block: Block, size: int) -> np.ndarray:
    """First words of the runs of ``size`` words that lie in one text."""
    starts = np.arange(max(0, len(block.hashes) - size + 1))
    return starts[np.repeat(block.offsets[1:], np.diff(block.offsets))[:len(starts)] >= starts + size]
