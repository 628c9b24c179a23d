import os
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from isobar.llm.packing import best_fit, byte_bpe, packed, token_ids


def test_pieces_hold_all_ids_and_sequences_have_no_gaps(spark, corpus):
    rows = corpus + [(500, "end<|endoftext|> of text   \x00 'll 12345"), (None, None), (3, corpus[3][1])]
    got = packed(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, length int"), size=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for doc, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        cuts = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        want += [(doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in got)
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256
    assert len(filled) <= 1.1 * sum(r.length for r in got) / 256 + 1


def test_plan_is_as_good_as_placing_one_by_one():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 101, 3000)
    plan = best_fit(dict(zip(*map(lambda a: a.tolist(), np.unique(lengths, return_counts=True)))), 100)
    free = []
    for length in sorted(lengths.tolist(), reverse=True):
        fits = [g for g in free if g >= length]
        gap = min(fits) if fits else 100
        if fits:
            free.remove(gap)
        free.append(gap - length)
    counts = Counter(lengths.tolist())
    filled = Counter()
    for i, (length, rank, first, offset) in enumerate(plan.tolist()):
        after = [r for r in plan.tolist() if r[0] == length and r[1] > rank]
        for sequence in range(first, first + (min(r[1] for r in after) if after else counts[length]) - rank):
            filled[sequence] += length
    assert len(filled) == len(free) and max(filled.values()) <= 100 and filled.total() == lengths.sum()


def test_empty_table(spark):
    assert packed(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_very_long_white_space_keeps_its_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        encoder = byte_bpe(file.read())
    tokenizer = Tokenizer.from_file(path)
    for text in (" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", "x" + " " * 1500 + "word" + "\u3000 \r\n" * 900 + ".", " " * 1001 + "\n" * 999 + "1",
                 "\x1c" * 3000 + " \x1f" * 2000 + "e", "a" + " " * 1000, "<|endoftext|>" + "\t" * 5000 + "<|endoftext|>"):
        assert token_ids(encoder, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
