import math
import random
import re
from collections import Counter

from isobar.llm import search
from isobar.llm.search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, top=10):
    counted = [(doc, Counter(terms(text))) for doc, text in docs if doc is not None and terms(text)]
    holders = Counter(t for _, c in counted for t in c)
    n, length = len(counted), sum(c.total() for _, c in counted)
    out = []
    for item, text in set(items):
        scores = []
        for doc, c in counted:
            m = 100 - 90 + (90 * c.total() * n) // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            scores.append((-score, doc))
        out += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:top])]
    return sorted(out, key=str)


def test_ranks_equal_a_search_of_every_document(spark, monkeypatch):
    rng = random.Random(9)
    words = [f"t{i}" for i in range(60)] + ["Été", "ÉTÉ", "naïve", "x-y", "A1b"]

    def text(n):
        return " ".join(rng.choice(words[:rng.choice([5, 20, 65])]) for _ in range(n))

    docs = [(i * 31 % 4001, text(rng.choice([1, 4, 30, 200]))) for i in range(700)]
    docs += [(5000 + i, docs[3][1].upper()) for i in range(30)] + [(6000, None), (6001, ""), (6002, " .,-"), (None, "t1 t2")]
    docs += [(6003, "t1 " * 100_000), docs[7]]
    items = [(i, text(12)) for i in range(25)] + [(30, None), (31, "?!"), (32, "nowhere"), (33, docs[3][1]), (None, "t7"), (1, "t9"), (1, "t9")]
    table = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, item_id long").repartition(6)
    asked = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, doc_id long")
    want = expected(docs, items)
    assert sorted(map(tuple, ranked_documents(table, asked).collect()), key=str) == want
    for name, value in {"PASS_TERMS": 60, "TILE_ITEMS": 3, "TILE_TERMS": 7, "TILE_DOCS": 50}.items():
        monkeypatch.setattr(search, name, value)
    assert sorted(map(tuple, ranked_documents(table, asked).collect()), key=str) == want
    assert ranked_documents(table.limit(0), asked).count() == ranked_documents(table, asked.limit(0)).count() == 0
