import os

import pytest

from isobar.llm.ngram_join import near_duplicates
from isobar.session import checkpoint_root


def components(rows, size, percent):
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    parent = {doc: doc for doc in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {(doc, len(s), root(doc)) for doc, s in sets.items()}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_components_equal_all_pairs(spark, corpus, size, percent):
    docs = spark.createDataFrame([(*row, "x") for row in corpus], "doc_id long, text string, n_shingles string")
    got = near_duplicates(docs, size, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert len(got) == len(corpus)
    assert {tuple(r) for r in got} == components(corpus, size, percent)


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (None, None), (3, "a b c"), (3, "a b c"), (2, "d")]
    got = near_duplicates(spark.createDataFrame(rows, schema)).select("doc_id", "component_id").collect()
    assert sorted(map(str, map(tuple, got))) == ["(2, 2)", "(3, 3)", "(3, 3)", "(None, 3)", "(None, None)"]


def test_prefixes_of_single_documents_do_not_stay_on_disk(spark, corpus):
    def stored_prefixes():
        return {f for f in os.listdir(checkpoint_root(spark)) if f.startswith("shingle-prefixes")}

    before = stored_prefixes()
    found = near_duplicates(spark.createDataFrame(corpus, "doc_id long, text string"))
    assert stored_prefixes() <= before
    assert found.count() == len(corpus)
