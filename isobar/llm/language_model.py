"""Interpolated modified Kneser-Ney trigram model, counted in Spark and memory-mapped by workers.

Tasks count runs of three words and hand them on as sorted arrays, cut into buckets by the
hash of their first two words. Pairs are counted by the different words before them, and
single words by the different words before those, so each order is made from the one above.
One task merges a bucket and writes it to the shared checkpoint folder, which workers
must see as a mounted folder. For scoring, each worker maps the files and looks up the
hashes of its texts in sorted order; the model is never loaded or sent as a whole.

Runs, pairs and the statistics of single words use 40 bits of each word's hash; exact word
counts use 64. A run or pair is looked up by bucket and 40 bits more: 16 name its cell in the
bucket, so only 24 are stored.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.jobs import dropped, on_workers, scratch_folder, stored
from isobar.llm.words import BLOCK_BYTES, blocks, mix

#: Hashes that stand for the start and the end of a text.
BEGIN, END = np.uint64(0x1F83D9ABFB41BD6B), np.uint64(0x5BE0CD19137E2179)
#: Tokens that a task counts before it hands them on, and pairs aimed at in a bucket.
CHUNK_TOKENS, BUCKET_PAIRS = 2_000_000, 1_500_000
#: Counts are gathered for one share of the buckets after the other (a power of two), so the disk holds a share at a time.
SHARES = 4
#: Files that a task keeps mapped at a time.
OPEN_MAPS = 16_384
#: Bytes of text scored at once. Each block visits most buckets, so larger ones make fewer visits.
SCORED_BYTES = 2 * BLOCK_BYTES
#: Texts, and characters of each, that short codes for frequent words are chosen from.
CODE_TEXTS, CODE_CHARS = 4_000, 2_000
PART = "kind string, bucket int, data binary"
#: Tables whose keys are hashes of several words.
HASHED = ("triple", "context", "pair")
_SHORT = np.uint64(24)


def _tokens(batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(batch, first row, tokens, the token before each, bounds of the texts); every text ends with END."""
    for batch in batches:
        for block in blocks(batch.column("text"), block_bytes=block_bytes):
            words = np.insert(block.hashes, block.offsets[1:], END)
            bounds = block.offsets + np.arange(len(block.offsets))
            before = np.concatenate(([BEGIN], words[:-1]))
            before[bounds[:-1]] = BEGIN
            yield batch, block.first, words, before, bounds


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of pairs; both sides are hashes themselves, so one round of mixing is enough."""
    return mix(before * np.uint64(0x9FB21C651E98DF25) + words)


def _earlier(before: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The token two places before each; BEGIN before the start of a text."""
    earlier = np.concatenate(([BEGIN], before[:-1]))
    earlier[bounds[:-1]] = BEGIN
    return earlier


def _triple_keys(contexts: np.ndarray, words: np.ndarray, bits: int) -> np.ndarray:
    """Keys that lie in the bucket of their context, the pair of words before."""
    keys = mix(contexts * np.uint64(0x9FB21C651E98DF25) + words)
    return contexts >> np.uint64(64 - bits) << np.uint64(64 - bits) | keys >> np.uint64(bits) if bits else keys


def _changes(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.empty(0, np.int64)


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys in order, and the place of each before.

    The places are sorted as the lowest bits of the keys, which takes half the time of ``np.argsort``. Where keys
    differ only in the bits that the places take, these few are put in order by a full sort.
    """
    if not len(keys):
        return keys, np.empty(0, np.int64)
    low = len(keys).bit_length()
    spare = min(64 - int(keys.max()).bit_length(), 63)
    order = _placed(keys << np.uint64(spare), low)
    found = keys[order]
    if low > spare and (found[1:] < found[:-1]).any():
        order = np.argsort(keys)
        found = keys[order]
    return found, order


def _placed(keys: np.ndarray, low: int) -> np.ndarray:
    """Places of the keys in the order of all but their ``low`` lowest bits, which hold the places meanwhile."""
    keys = keys >> np.uint64(low) << np.uint64(low)
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    keys &= np.uint64((1 << low) - 1)
    return keys.view(np.int64)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys, the place of one row of each, and the values summed by key."""
    keys, order = _sorted(keys)
    first = _changes(keys)
    return keys[first], order[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def _planes(column: np.ndarray) -> bytes:
    """A column byte plane by byte plane, which compresses well for sorted or small numbers."""
    width = max(1, (int(column.max()).bit_length() + 7) // 8) if len(column) else 1
    return bytes([width]) + column.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _frequent_words(texts: DataFrame, rows: int) -> np.ndarray:
    """The words that get codes of two bytes, the most frequent first; place 0 stands for all others.

    They are chosen from the beginnings of some texts. The choice changes the size of what tasks hand on, never a count.
    """
    begun = texts.select(F.substring("text", 1, CODE_CHARS).alias("text"))
    some = begun.sample(min(1.0, CODE_TEXTS / max(rows, 1)), seed=1).limit(2 * CODE_TEXTS).toArrow().column("text")
    seen = [block.hashes >> _SHORT for chunk in some.chunks for block in blocks(chunk)]
    kinds, times = np.unique(np.concatenate([np.array([BEGIN >> _SHORT, END >> _SHORT]), *seen]), return_counts=True)
    return np.concatenate((np.array([2 ** 64 - 1], np.uint64), kinds[np.argsort(-times)][:65_535]))


def _codes(frequent: np.ndarray) -> np.ndarray:
    """The place in ``frequent`` by 20 bits of the hash; of words that share them the most frequent has a code."""
    codes = np.zeros(1 << 20, np.uint16)
    codes[(frequent[:0:-1] >> np.uint64(20)).astype(np.int64)] = np.arange(len(frequent) - 1, 0, -1)
    return codes


def _packed(columns: list[np.ndarray], frequent: np.ndarray, codes: np.ndarray) -> bytes:
    """Columns of equal length, compressed. In columns of hashes frequent words are written as their codes."""
    out = []
    for column in columns:
        hashed = len(column) > 0 and int(column.max()) >> 24 > 0
        others = column
        if hashed:
            code = codes[(column >> np.uint64(20) & np.uint64((1 << 20) - 1)).astype(np.int64)]
            code[frequent[code] != column] = 0
            others = column[code == 0]
            out += [b"\1", _planes(code)]
        else:
            out.append(b"\0")
        out += [np.array([len(others)], np.uint32).tobytes(), _planes(others)]
    data = b"".join(out)
    return np.array([len(columns[0]), len(columns), len(data)], np.uint32).tobytes() + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes, frequent: np.ndarray) -> list[np.ndarray]:
    rows, count, size = np.frombuffer(data, np.uint32, 3).tolist()
    data, at = pa.decompress(data[12:], size, "zstd", asbytes=True), 0

    def planes(length: int) -> np.ndarray:
        nonlocal at
        width = data[at]
        column = np.zeros((length, 8), np.uint8)
        column[:, :width] = np.frombuffer(data, np.uint8, length * width, at + 1).reshape(width, length).T
        at += 1 + length * width
        return column.view(np.uint64).ravel()

    columns = []
    for _ in range(count):
        hashed = data[at]
        at += 1
        code = planes(rows).astype(np.int64) if hashed else None
        others = int(np.frombuffer(data, np.uint32, 1, at)[0])
        at += 4
        column = planes(others)
        if hashed:
            named = frequent[code]
            named[code == 0] = column
            column = named
        columns.append(column)
    return columns


def _parts(kind: str, keys: np.ndarray, columns: list[np.ndarray], bits: int, frequent: np.ndarray, key_bits: int = 64) -> pa.RecordBatch:
    """One row for each bucket that the sorted keys fall in."""
    buckets = (keys >> np.uint64(key_bits - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    first = _changes(buckets)
    found, codes = buckets[first], _codes(frequent)
    data = [_packed([c[a:b] for c in columns], frequent, codes) for a, b in zip(first, [*first[1:], len(keys)])]
    return pa.RecordBatch.from_arrays([pa.array([kind] * len(found), pa.string()), pa.array(found.astype(np.int32)),
                                       pa.array(data, pa.binary())], ["kind", "bucket", "data"])


def _handed_on(kind: str, keys: np.ndarray, columns: list[np.ndarray], times: np.ndarray | None, bits: int, frequent: np.ndarray) -> pa.RecordBatch:
    """The rows of ``columns`` by the buckets of their keys, with how often each occurs (``times``, or once).

    One sort puts rows of a bucket together, in it those with the same first word, which compress well, and among
    these equal rows, which become one. A few equal rows may stay apart; their counts are added up in the bucket.
    """
    near = (columns[0] >> _SHORT & np.uint64(0xFFFF)) << np.uint64(48 - bits)
    rest = (keys ^ columns[-1]) * np.uint64(0x9FB21C651E98DF25) >> np.uint64(bits + 16)
    bucket = keys >> np.uint64(64 - bits) << np.uint64(64 - bits) if bits else np.uint64(0)
    order = _placed(bucket | near | rest, len(keys).bit_length())
    columns = [c[order] for c in columns]
    new = np.ones(len(keys), bool)
    new[1:] = reduce(np.logical_or, [c[1:] != c[:-1] for c in columns])
    first = np.flatnonzero(new)
    times = np.diff(first, append=len(keys)).astype(np.uint64) if times is None else np.add.reduceat(times[order], first)
    return _parts(kind, keys[order[first]], [*(c[first] for c in columns), times], bits, frequent)


def _kinds(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each row, the same for equal rows, and one place of each number.

    Most rows are of few kinds, so 16 bits tell them apart; only the others are sorted.
    """
    slots = (rows * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)
    holder = np.full(1 << 16, -1)
    holder[slots] = np.arange(len(rows))
    used = holder >= 0
    first = holder[used]
    code = (np.cumsum(used) - 1)[slots]
    others = np.flatnonzero(rows[first][code] != rows) if len(rows) else slots
    if len(others):
        _, place, number = np.unique(rows[others], return_index=True, return_inverse=True)
        code[others] = len(first) + number
        first = np.concatenate((first, others[place]))
    return code, first


def _write(folder: str, name: str, keys: dict[str, np.ndarray], *values: np.ndarray) -> None:
    """Write a bucket's sorted keys and their values; each file appears at once and whole, also when a task runs again.

    Few keys have large counts, so each key only holds the number of its combination of values in a table.
    """
    row = values[0].astype(np.uint64)
    for column in values[1:]:
        row = mix(row) + column.astype(np.uint64)
    code, first = _kinds(row)
    os.makedirs(folder, exist_ok=True)
    for part, array in {**keys, "code": code.astype(np.min_scalar_type(len(first))), "table": np.stack([v[first] for v in values])}.items():
        begun = f"{folder}/.{uuid.uuid4().hex}.npy"
        np.save(begun, array)
        os.replace(begun, f"{folder}/{name}.{part}.npy")


def _histogram(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4, and how many there are."""
    return [int((counts == n).sum()) for n in (1, 2, 3, 4)] + [len(counts)]


def _found(cells: np.ndarray, stored_keys: np.ndarray, checks: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the upper 40 bits of ``keys`` lie in a bucket, and whether they do; all keys halve their cells together."""
    cell = (keys >> np.uint64(48)).astype(np.int64)
    wanted, check = (keys >> np.uint64(32)).astype(np.uint16), (keys >> np.uint64(24)).astype(np.uint8)
    at, end = cells[cell].astype(np.int64), cells[cell + 1].astype(np.int64)
    step = 1 << int((end - at).max()).bit_length() >> 1
    while step:
        ahead = at + step
        at += step * ((stored_keys[np.minimum(ahead, end) - 1] < wanted) & (ahead <= end))
        step >>= 1
    place = np.minimum(at, len(stored_keys) - 1)
    same = (at < end) & (stored_keys[place] == wanted)
    # few keys of a cell share these 16 bits, so the last 8 are compared one after the other
    behind = np.flatnonzero(same & (checks[place] < check))
    while len(behind):
        place[behind] += 1
        behind = behind[place[behind] < end[behind]]
        behind = behind[(stored_keys[place[behind]] == wanted[behind]) & (checks[place[behind]] < check[behind])]
    place = np.minimum(place, len(stored_keys) - 1)
    return place, same & (stored_keys[place] == wanted) & (checks[place] == check)


@dataclass
class TrigramModel:
    """Where the arrays lie, and the totals of the corpus. Made by ``train``."""

    folder: str
    bits: int
    tokens: int
    words: int
    triples: list[int]
    pairs: list[int]
    endings: list[int]

    @staticmethod
    def discounts(histogram: list[int]) -> np.ndarray:
        """What counts of 0, 1, 2 and 3 or more lose."""
        n = [max(1, x) for x in histogram[:4]]
        y = n[0] / (n[0] + 2 * n[1])
        return np.array([0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))])

    def _array(self, cache: dict, name: str) -> np.ndarray | None:
        if name not in cache:
            if len(cache) >= OPEN_MAPS:
                cache.clear()
            path = f"{self.folder}/{name}.npy"
            cache[name] = np.asarray(np.load(path, mmap_mode="r")) if os.path.exists(path) else None
        return cache[name]

    def _look_up(self, cache: dict, kind: str, keys: np.ndarray, key_bits: int, unknown: list[float],
                 figures: Callable[[np.ndarray], list[np.ndarray]] = list) -> np.ndarray:
        """The figures made from the values stored for sorted keys, a row for each; ``unknown`` where a key is not stored."""
        out = np.repeat(np.array(unknown, float)[:, None], len(keys), 1)
        buckets = (keys >> np.uint64(key_bits - self.bits)).astype(np.int64) if self.bits else np.zeros(len(keys), np.int64)
        first = _changes(buckets)
        for bucket, a, b in zip(buckets[first].tolist(), first.tolist(), [*first[1:].tolist(), len(keys)]):
            stored_keys = self._array(cache, f"{kind}-{bucket}.keys")
            if stored_keys is None or not len(stored_keys):
                continue
            if kind in HASHED:
                at, same = _found(*(self._array(cache, f"{kind}-{bucket}.{part}") for part in ("cells", "keys", "check")),
                                  keys[a:b] << np.uint64(self.bits))
            else:
                at = np.minimum(np.searchsorted(stored_keys, keys[a:b]), len(stored_keys) - 1)
                same = stored_keys[at] == keys[a:b]
            code, table = (self._array(cache, f"{kind}-{bucket}.{part}") for part in ("code", "table"))
            known = np.flatnonzero(same)
            code, known = code[at[known]], known + a
            many = len(code) > table.shape[1]
            for row, column in zip(out, figures(table if many else table[:, code])):
                row[known] = column[code] if many else column
        return out

    @staticmethod
    def _kept(lost: np.ndarray) -> Callable[[np.ndarray], list[np.ndarray]]:
        """Makes discounted counts of counts."""
        return lambda table: [np.maximum(table[0] - lost[np.minimum(table[0], 3).astype(np.int64)], 0)]

    @staticmethod
    def _shares(lost: np.ndarray) -> Callable[[np.ndarray], list[np.ndarray]]:
        """Makes the sum of a context's counts and the share they lose of its last four values: the sum, and how many are 1, 2, and more."""
        def shares(table: np.ndarray) -> list[np.ndarray]:
            total, once, twice, more = table[-4:]
            whole = np.where(total > 0, total, np.inf)
            return [whole, np.where(total > 0, (lost[1] * once + lost[2] * twice + lost[3] * more) / whole, 1)]
        return shares

    def score(self, cache: dict, words: np.ndarray, before: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: whether it was seen in training, and its log10 probability, first by word frequency, then by the model."""
        unknown = [np.inf, 1]  # a context that was never seen leaves all to the order below
        tokens, order = _sorted(np.append(words, BEGIN))
        new = np.ones(len(tokens), bool)
        new[1:] = tokens[1:] != tokens[:-1]
        kinds, place = tokens[new], np.empty(len(tokens), np.int64)
        place[order] = np.cumsum(new) - 1
        word, begin = place[:-1], place[-1]
        seen, = self._look_up(cache, "word", kinds, 64, [0])
        base = np.log10((seen + 0.1) / (self.tokens + 0.1 * (self.words + 1)))
        lost, spread = self.discounts(self.endings), max(1, self.pairs[4])
        free = (lost[1:] * [*self.endings[:2], self.endings[4] - sum(self.endings[:2])]).sum() / spread
        pair_lost, triple_lost = self.discounts(self.pairs), self.discounts(self.triples)
        preceded, total, left = self._look_up(cache, "stat", kinds >> _SHORT, 40, [0, *unknown],
                                              lambda table: self._kept(lost)(table) + self._shares(pair_lost)(table))
        lower = preceded / spread + max(free, 1e-12) / (self.words + 1)

        starts = bounds[:-1]
        context = np.append(begin, word[:-1])
        context[starts] = begin
        # a pair is the context of the token after it; the last key is the context of first tokens
        pairs = _pair_keys(np.append(before, BEGIN) >> _SHORT, np.append(words, BEGIN) >> _SHORT)
        keys, order = _sorted(pairs)
        found = np.empty((3, len(pairs)))
        found[0, order] = self._look_up(cache, "pair", keys, 64, [0], self._kept(pair_lost))[0]
        for row, column in zip(found[1:], self._look_up(cache, "context", keys, 64, unknown, self._shares(triple_lost))):
            row[order] = column
        chance = found[0, :-1] / total[context] + left[context] * lower[word]

        def shifted(values: np.ndarray) -> np.ndarray:
            values = np.append(values[-1], values[:-2])
            values[starts] = values[0]
            return values

        keys, order = _sorted(_triple_keys(shifted(pairs), words >> _SHORT, self.bits))
        count = np.empty(len(words))
        count[order] = self._look_up(cache, "triple", keys, 64, [0], self._kept(triple_lost))[0]
        chance = count / shifted(found[1]) + shifted(found[2]) * chance
        return seen[word] > 0, base[word], np.log10(chance)


def train(texts: DataFrame) -> TrigramModel:
    """Count all of ``texts`` (column text; null counts as empty) and store the model's arrays."""
    spark = texts.sparkSession
    folder = scratch_folder(spark, "language-model")
    if "://" in folder:
        raise ValueError(f"the language model needs a checkpoint folder that workers see as a mounted one, not {folder}")
    size, rows = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("text")).first()
    bits = max(0, int(size / 6 / BUCKET_PAIRS)).bit_length()
    shares = min(SHARES, 1 << bits)
    coded = spark.sparkContext.broadcast(_frequent_words(texts, rows))

    def count(share: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[np.ndarray] = []
        held: list[list[np.ndarray]] = []

        def counted_words() -> pa.RecordBatch:
            words = np.concatenate(seen)
            seen.clear()
            return _handed_on("word", words, [words], None, bits, coded.value)

        def counted() -> pa.RecordBatch:
            words, before, earlier = (np.concatenate(c) for c in zip(*held))
            held.clear()
            return _handed_on("triple", _pair_keys(earlier, before), [earlier, before, words], None, bits, coded.value)

        for _, _, words, before, bounds in _tokens(batches):
            if share == 0:
                seen.append(words)
                if sum(map(len, seen)) >= CHUNK_TOKENS:
                    yield counted_words()
            run = [x >> _SHORT for x in (words, before, _earlier(before, bounds))]
            if shares > 1:
                own = _pair_keys(run[2], run[1]) >> np.uint64(64 - bits) & np.uint64(shares - 1) == share
                run = [x[own] for x in run]
            held.append(run)
            if sum(len(r[0]) for r in held) >= CHUNK_TOKENS:
                yield counted()
        if seen:
            yield counted_words()
        if held:
            yield counted()

    def write_hashed(name: str, keys: np.ndarray, *values: np.ndarray) -> None:
        rest = keys << np.uint64(bits)
        cells = np.searchsorted(rest >> np.uint64(48), np.arange((1 << 16) + 1, dtype=np.uint64)).astype(np.uint32)
        _write(folder, name, {"cells": cells, "keys": (rest >> np.uint64(32)).astype(np.uint16), "check": (rest >> np.uint64(24)).astype(np.uint8)}, *values)

    def spread(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of each key: the sum of its counts, and how many are 1, 2, and more."""
        keys, _, total, once, twice, all_ = _summed(
            keys, times, (times == 1).astype(np.uint64), (times == 2).astype(np.uint64), np.ones(len(times), np.uint64))
        return keys, total, once, twice, all_ - once - twice

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by kind and bucket; each bucket is merged, written, and reported."""
        for (kind, bucket), columns in _grouped(batches, coded.value):
            if kind == "word":
                keys, _, times = _summed(columns[0], columns[1])
                _write(folder, f"word-{bucket}", {"keys": keys}, times)
                yield _total("word", [int(times.sum()), len(keys)])
            elif kind == "triple":
                contexts = _pair_keys(columns[0], columns[1])
                keys, at, times = _summed(_triple_keys(contexts, columns[2], bits), columns[3])
                write_hashed(f"triple-{bucket}", keys, times)
                yield _total("triples", _histogram(times))
                keys, *figures = spread(contexts[at], times)
                write_hashed(f"context-{bucket}", keys, *figures)
                before, words = columns[1][at], columns[2][at]
                # nothing comes before the start of a text, so pairs there keep their own counts
                preceded = np.where(before == BEGIN >> _SHORT, times, np.uint64(1))
                yield _handed_on("pair", _pair_keys(before, words), [before, words], preceded, bits, coded.value)
            elif kind == "pair":
                keys, at, times = _summed(_pair_keys(columns[0], columns[1]), columns[2])
                write_hashed(f"pair-{bucket}", keys, times)
                yield _total("pairs", _histogram(times))
                before, *figures = spread(columns[0][at], times)
                none = np.zeros(len(before), np.uint64)
                yield _parts("stat", before, [before, none, *figures], bits, coded.value, 40)
                words, _, preceded = _summed(columns[1][at], np.ones(len(at), np.uint64))
                none = np.zeros(len(words), np.uint64)
                yield _parts("stat", words, [words, preceded, none, none, none, none], bits, coded.value, 40)
            else:
                keys, _, *sums = _summed(columns[0], *columns[1:])
                _write(folder, f"stat-{bucket}", {"keys": keys}, *sums)
                yield _total("ending", _histogram(sums[0][sums[0] > 0]))

    def merged(parts: DataFrame) -> DataFrame:
        dealt = parts.repartition(F.col("kind"), F.col("bucket")).sortWithinPartitions("kind", "bucket")
        return stored(on_workers(dealt, merge, PART), "model-parts")

    sums = {"word": np.zeros(2, np.int64), **{kind: np.zeros(5, np.int64) for kind in ("triples", "pairs", "ending")}}
    made: list[DataFrame] = []
    for level, lower in (("triple", "pair"), ("pair", "stat"), ("stat", None)):
        if made:
            mine = F.col("bucket").bitwiseAND(shares - 1)
            source = reduce(DataFrame.union, made).where(F.col("kind") == level)
            parts = [source.where(mine == share) for share in range(shares)]
        else:
            parts = [on_workers(texts.select("text"), partial(count, share), PART) for share in range(shares)]
        done = [merged(part) for part in parts]
        for table in made:
            dropped(table)
        made = done
        totals = reduce(DataFrame.union, made).where(~F.col("kind").eqNullSafe(lower))
        figures = totals.select("kind", F.posexplode(F.split(F.col("data").cast("string"), ",")))
        for kind, place, value in figures.groupBy("kind", "pos").agg(F.sum(F.col("col").cast("long"))).collect():
            sums[kind][place] = value
    return TrigramModel(folder, bits, *sums["word"].tolist(), *(sums[kind].tolist() for kind in ("triples", "pairs", "ending")))


def _total(kind: str, figures: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([kind]), pa.array([0], pa.int32()),
                                       pa.array([",".join(map(str, figures)).encode()], pa.binary())], ["kind", "bucket", "data"])


def _grouped(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[tuple[tuple[str, int], list[np.ndarray]]]:
    key, held = None, []
    for batch in batches:
        for kind, bucket, data in zip(*batch.columns):
            here = kind.as_py(), bucket.as_py()
            if here != key and held:
                yield key, [np.concatenate(c) for c in zip(*held)]
                held = []
            key = here
            held.append(_unpacked(data.as_py(), frequent))
    if held:
        yield key, [np.concatenate(c) for c in zip(*held)]


def scored(texts: DataFrame, model: TrigramModel) -> DataFrame:
    """Score every row of ``texts`` (doc_id, text; null text: empty).

    Words are lower-cased (A-Z) and cut at ASCII white space; the end of a text is a token too. Returns
    doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability under
    word frequencies smoothed by 0.1), score (under the model) and perplexity.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict = {}
        for batch, first, words, before, bounds in _tokens(batches, SCORED_BYTES):
            known, base, chance = model.score(cache, words, before, bounds)
            starts, count = bounds[:-1], np.diff(bounds)
            score = np.add.reduceat(chance, starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[first:first + len(count)], pa.array(count), pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                 pa.array(np.full(len(count), model.tokens)), pa.array(np.add.reduceat(base, starts)), pa.array(score),
                 pa.array(10 ** np.minimum(-score / count, 300))],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    rows = texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return on_workers(rows, score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, "
                                   "score double, perplexity double")
