import random

import numpy as np
import pytest

from isobar.llm import cuckoo, line_index
from isobar.llm.line_index import deduplicated, deleted, empty_index, inserted

SCHEMA = "doc_id long, text string, line string, places string"


def key(line):
    bare = line.strip(" \t\n\x0b\x0c\r")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in bare)


def expected(indexed, rows):
    first, last = {}, {}
    for doc, text in indexed:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 10:
                first[key(line)] = min(first.get(key(line), doc), doc)
                last[key(line)] = max(last.get(key(line), doc), doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or first.get(key(x), doc) == doc]
        out.append((doc, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    lines = [f"Line number {i} Äß" for i in range(40)] + ["short", "", "exactly 10", "exactly 9", "  ALL rights reserved\t", "all RIGHTS reserved"]
    texts = ["\n".join(rng.choice(lines) if rng.random() < 0.6 else f"only here {rng.random()}" for _ in range(rng.choice([1, 3, 9])))
             for _ in range(150)]
    texts += [None, "", "\n", "all rights reserved\r\nall rights reserved", "x" * 200_000 + "\nall rights reserved"]
    rows = [(i * 37 % 997, t) for i, t in enumerate(texts)]
    return rows + [(None, texts[0]), (None, "all rights reserved"), rows[5], (rows[6][0], "other text of one id\nall rights reserved")]


def compare(found, want):
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, map(tuple, want)))


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_adding_and_deleting_equal_a_search_of_all_lines(spark, rows, monkeypatch):
    monkeypatch.setattr(cuckoo, "KEYS", 100)  # so that the second load needs more shards
    ids = sorted({r[0] for r in rows if r[0] is not None})
    early = [r for r in rows if r[0] in ids[::2]]
    late = [r for r in rows if r[0] not in ids[::2]]
    one = inserted(empty_index(spark), frame(spark, early))
    compare(deduplicated(one, frame(spark, early)), expected(early, early))
    both = inserted(one, frame(spark, late))
    assert both.shards > one.shards
    want = expected(rows, rows)
    assert sum(r[3] for r in want) > 100
    compare(deduplicated(both, frame(spark, rows)), want)
    back = deleted(both, frame(spark, [r for r in early if r[0] is not None]))
    compare(deduplicated(back, frame(spark, late)), expected(late, late))
    compare(back.counts, inserted(empty_index(spark), frame(spark, late)).counts.collect())


def test_filters_spare_look_ups(spark, rows):
    index = inserted(empty_index(spark), frame(spark, rows))
    lines = index.counts.count()
    assert index.counts.where("first < last").count() <= line_index._known(index.counts, index, 2).count() < lines / 4
    assert deduplicated(inserted(empty_index(spark), frame(spark, [])), frame(spark, [])).count() == 0


def test_filter_holds_what_was_added_and_not_removed():
    rng = np.random.default_rng(1)
    keys = rng.integers(-2 ** 63, 2 ** 63 - 1, 150_000)
    table = cuckoo.load(None)
    cuckoo.add(table, keys)
    cuckoo.add(table, keys[:10_000])
    assert (cuckoo.copies(table, keys[:10_000]) >= 2).all() and (cuckoo.copies(table, keys) >= 1).all()
    cuckoo.remove(table, keys[:100_000])
    table = cuckoo.load(table.tobytes())
    assert (cuckoo.copies(table, keys[:10_000]) >= 1).all() and (cuckoo.copies(table, keys[100_000:]) >= 1).all()
    assert (cuckoo.copies(table, keys[10_000:100_000]) > 0).mean() < 0.001
    assert (table > 0).sum() == 60_000
    with pytest.raises(ValueError):
        cuckoo.remove(table, rng.integers(0, 2 ** 62, 100))
