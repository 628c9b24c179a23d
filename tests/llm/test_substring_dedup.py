import hashlib

from isobar.llm.substring_dedup import deduplicated_digests


def expected(rows, window):
    first, words = {}, [(d, (t or "").encode().split()) for d, t in rows]
    for doc, text in words:
        for i in range(len(text) - window + 1):
            key = tuple(text[i:i + window])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text in words:
        gone = set()
        for i in range(len(text) - window + 1):
            if first[tuple(text[i:i + window])] < doc:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(text) if i not in gone)
        out.append((doc, len(text), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


def test_removed_words_equal_a_search_for_every_window(spark, corpus):
    rows = corpus + [corpus[3], corpus[7], (5, corpus[9][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    got = deduplicated_digests(docs).collect()
    want = expected(rows, 50)
    assert sorted(map(tuple, got)) == sorted(want)
    assert sum(r[2] > 0 for r in want) > 10


def test_rows_without_id_and_empty_table(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id long, text string")
    removed = {r.doc_id: r.n_removed for r in deduplicated_digests(docs).collect()}
    assert removed == {None: 0, 1: 0, 2: 60}
    assert deduplicated_digests(docs.limit(0)).count() == 0
