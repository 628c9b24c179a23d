import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isobar.llm.jobs import keyed
from isobar.llm.suffix_dedup import SEED, _minimisers, _of_several_documents, _windows, repeated_passages, without_passages


def test_passages_agree_with_a_search_for_every_window(spark, corpus):
    docs = spark.createDataFrame([(*r, 7) for r in corpus], "doc_id long, text string, start int")
    found = {r.doc_id: r for r in repeated_passages(docs, 50).collect()}
    first, words = {}, {d: (t or "").split() for d, t in corpus}
    for doc, text in sorted(words.items()):
        for i in range(len(text) - 49):
            first.setdefault(tuple(text[i:i + 50]), doc)
    for doc, text in words.items():
        want = {j for i in range(len(text) - 49) if first[tuple(text[i:i + 50])] < doc for j in range(i, i + 50)}
        got = {j for a, b in (found[doc].spans if doc in found else []) for j in range(a, b)}
        assert got == want, doc
        assert all(s < doc for s in (found[doc].sources if doc in found else []))
    assert len(found) > 10


@pytest.mark.parametrize("passage_words", [50, 55, 60])
def test_one_copy_stays_behind_a_shortened_first(spark, passage_words):
    order = random.Random(passage_words).sample(range(400), 400)
    passage = [f"p{i}" for i in range(passage_words)]
    rows = []
    for doc in range(400):
        around = [[f"{side}{order[doc]}-{i}" for i in range(30)] for side in "ab"]
        rows.append((doc, " ".join(around[0] + (passage if doc else passage[:49]) + around[1])))
    found = {r.doc_id: r.spans for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sorted(found) == list(range(2, 400))
    for spans in found.values():
        assert {j for a, b in spans for j in range(a, b)} == set(range(30, 30 + passage_words))


def test_cut_texts_keep_the_rest(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, f"a  b\n{passage}\tc", 5), (2, f" x {passage}\ny  z", 5), (3, passage, 5), (4, None, 0), (None, passage, 5),
            (5, "  ", 2), (1, f"a  b\n{passage}\tc", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    left = sorted((str(tuple(r)) for r in without_passages(docs, repeated_passages(docs)).collect()))
    want = [(r[0], r[1], len(r[1] or "") if r[1] is not None else None) for r in rows]
    want[1] = (2, " x y  z", 7)
    del want[2]
    assert left == sorted(map(str, want))
    assert repeated_passages(docs.limit(0)).count() == 0


def test_neighbours_limit_the_windows():
    """Three suffixes of one seed; the last shares 4 words with its neighbour, so windows that reach further are left out."""
    def row(doc, after):
        return {"seed": 5, "after": np.array(after, np.uint32).tobytes(), "doc_id": doc, "start": 20, "before": np.arange(10, dtype=np.uint32).tobytes(),
                "_text_key": doc, "low": 0, "high": 10}

    words = list(range(10))
    rows = [row(1, words), row(2, words), row(3, words[:4] + [99] * 6), row(4, [100] * 10)]
    found = _windows(pa.RecordBatch.from_pylist(rows, pa.schema([(c, pa.binary() if c in ("after", "before") else pa.int32() if c in ("start", "low", "high")
                                                                  else pa.int64()) for c in rows[0]])), 10)
    assert Counter(found.column("doc_id").to_pylist()) == {1: 11, 2: 11, 3: 5, 4: 11}  # the last may have a neighbour in another batch


def test_seeds_of_several_documents_are_kept_and_a_frequent_one_spreads_over_tasks(spark):
    rows = [(doc, doc, 5, 0, 0, 25) for doc in range(20_000)] + [(7, 7, seed, at, 0, 25) for seed in range(100, 400) for at in range(3)]
    rows += [(doc, doc, seed, 9, 0, 25) for seed in range(500, 600) for doc in (3, 4)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        kept = _of_several_documents(spark.createDataFrame(rows, SEED)).select("seed", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    times = Counter(r.seed for r in kept)
    assert times[5] == 20_000 and all(times[seed] == 2 for seed in range(500, 600))
    tasks = Counter(r.task for r in kept if r.seed == 5)
    assert len(tasks) > 4 and max(tasks.values()) < 10_000
    assert sum(seed in times for seed in range(100, 400)) <= 2 * 8  # only those at the borders of tasks


def test_words_said_over_and_over_are_compared_once(spark):
    """Texts that repeat a word, a pair or a longer phrase, made up for the test, against a search for every window."""
    phrase, other = [f"p{i}" for i in range(60)], [f"q{i}" for i in range(30)]
    texts = {1: ["a"] * 300, 2: other + ["a"] * 700 + other, 3: ["a", "b"] * 200, 4: other + ["b", "a"] * 300 + ["c"] + ["a", "b"] * 40,
             5: phrase + other + phrase, 6: other[::-1] + phrase + ["d"] + phrase[:55] + other + phrase[5:], 7: ["e"] * 400, 8: phrase * 9,
             9: ["a"] * 49 + ["f"] + ["a"] * 50, 10: phrase[:30] * 8}
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in texts.items()], "doc_id long, text string")
    rows = Counter(r.doc_id for r in _minimisers(keyed(docs), 25, 50).collect())
    assert max(rows[d] for d in (1, 2, 3, 7)) < 20 and rows[4] < 30
    found, first = {r.doc_id: r.spans for r in repeated_passages(docs).collect()}, {}
    for doc, text in texts.items():
        windows = [tuple(text[i:i + 50]) for i in range(len(text) - 49)]
        want = {j for i, w in enumerate(windows) if first.setdefault(w, doc) < doc for j in range(i, i + 50)}
        assert {j for a, b in found.get(doc, []) for j in range(a, b)} == want, doc
    assert set(found) == {2, 4, 6, 8, 9}
