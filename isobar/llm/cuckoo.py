"""Cuckoo filters as numpy tables: sets of hashed keys that can be added to, asked and removed from.

A filter has 2**16 buckets of four 16-bit fingerprints (512 KB). A fingerprint lies in one of
two buckets, each found from the other and the fingerprint alone. A key may be held twice.
Answers can be too high by chance (about one in 8,000), never too low.
"""

from __future__ import annotations

import numpy as np

from isobar.llm.words import mix

BUCKETS, SLOTS = 1 << 16, 4
#: Keys a filter is planned for: held twice each, they fill 61 % of it, and moves stay short.
KEYS = 80_000


def load(data: bytes | None) -> np.ndarray:
    """The table stored as ``data``; a new one for None."""
    table = np.zeros((BUCKETS, SLOTS), np.uint16) if data is None else np.frombuffer(data, np.uint16).copy()
    return table.reshape(BUCKETS, SLOTS)


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint (never 0) and the first bucket of each 64-bit key."""
    mixed = mix(keys.view(np.uint64))
    return (mixed % np.uint64(65535)).astype(np.uint16) + np.uint16(1), (mixed >> np.uint64(48)).astype(np.int64)


def _other(bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
    return bucket ^ (mix(prints.astype(np.uint64)) & np.uint64(BUCKETS - 1)).astype(np.int64)


def copies(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How often each key is held, at least."""
    prints, bucket = _places(keys)
    other = _other(bucket, prints)
    found = [(table[at] == prints[:, None]).sum(axis=1) for at in (bucket, other)]
    return found[0] + np.where(other != bucket, found[1], 0)


def add(table: np.ndarray, keys: np.ndarray) -> None:
    """Add each key once more. Full buckets hand a fingerprint on to its other bucket."""
    prints, bucket = _places(keys)
    for turn in range(10_000):
        if not len(prints):
            return
        _, one = np.unique(bucket, return_index=True)
        rest = np.ones(len(prints), bool)
        rest[one] = False
        at, new = bucket[one], prints[one]
        empty = table[at] == 0
        slot = np.where(empty.any(axis=1), empty.argmax(axis=1), turn % SLOTS)
        pushed = table[at, slot]
        table[at, slot] = new
        out = pushed > 0
        prints, bucket = (np.concatenate((prints[rest], pushed[out])),
                          np.concatenate((_other(bucket[rest], prints[rest]), _other(at[out], pushed[out]))))
    raise ValueError("the filter is full")


def remove(table: np.ndarray, keys: np.ndarray) -> None:
    """Take each key out once; keys must have been added."""
    prints, bucket = _places(keys)
    while len(prints):
        other = _other(bucket, prints)
        _, one = np.unique((np.minimum(bucket, other) << 16) | prints, return_index=True)
        held = table[bucket[one]] == prints[one, None]
        at = np.where(held.any(axis=1), bucket[one], other[one])
        held = table[at] == prints[one, None]
        if not held.any(axis=1).all():
            raise ValueError("a key to remove is not in the filter")
        table[at, held.argmax(axis=1)] = 0
        rest = np.ones(len(prints), bool)
        rest[one] = False
        prints, bucket = prints[rest], bucket[rest]
