import re

from isobar.llm.decontaminate import benchmark_hits


def tokens(text):
    return re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower())


def expected(text, items, window=10):
    words, hit, found = tokens(text), set(), set()
    for item, body in items:
        item_words = tokens(body)
        size = min(window, len(item_words))
        wanted = {tuple(item_words[i:i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in wanted:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_hits_equal_a_search_for_every_window(spark, corpus):
    texts = dict(corpus)
    long_text = max((t or "" for t in texts.values()), key=len)
    items = [(i, " ".join(long_text.split()[i * 40:i * 40 + n])) for i, n in enumerate((10, 30, 12, 9, 25))]
    items += [(20, "A, b"), (21, "é"), (22, None), (23, "..."), (24, items[1][1].upper()), (3, items[3][1])]
    docs = spark.createDataFrame([(*r, 1) for r in corpus] + [(None, "a b", 1), (5, texts[5], 1)],
                                 "doc_id long, text string, n_words int")
    got = benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = [(d, *expected(t, items)) for d, t in [*corpus, (None, "a b"), (5, texts[5])]]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_words, r.n_hit, r.item_ids)) for r in got)
    assert sum(n > 0 for _, _, n, _ in want) > 3


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_hits(docs, none).where("n_hit > 0 or n_items > 0").count() == 0
    assert benchmark_hits(docs.limit(0), none).count() == 0
