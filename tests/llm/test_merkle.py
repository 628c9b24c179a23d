import hashlib
from itertools import groupby

from isobar.llm.merkle import audited, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, copy string, tree string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def grown(nodes):
    """The root of a list of digests, and each one's siblings as (left, right)."""
    paths, places, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, i in zip(paths, places):
            start = i - i % 16
            path.append(("".join(level[start:i]), "".join(level[i + 1:start + 16])))
        places = [i // 16 for i in places]
        level = [sha("".join(level[i:i + 16])) for i in range(0, len(level), 16)]
    return (level or [None])[0], paths


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    sources = [list(g) for _, g in groupby(rows, lambda r: r[1])]
    trees = [grown([leaf(r) for r in source]) for source in sources]
    root, above = grown([t[0] for t in trees])
    out = []
    for source, (subroot, paths), up in zip(sources, trees, above):
        for row, path in zip(source, paths):
            folded = leaf(row[:4] + (row[5],))
            for left, right in path + up:
                folded = sha(left + folded + right)
            out.append((row[0], leaf(row), subroot, root, sha("".join(a + b for a, b in path + up)), folded, folded == root))
    return out


def test_manifest_equals_a_tree_built_in_memory(spark):
    sizes = {"many": 4200, "two blocks": 257, "full": 256, "Ärger": 17, "run": 16, "pair": 2, "single": 1, None: 33, "": 3}
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            i = len(rows)
            text = [None, "", f"Text {i}", "ÄÖ ß\n" * 3][i % 4]
            rows.append((i * 7 % 5003, source, None if i % 5 else "de", i, text, text.lower() if text and i % 3 == 0 else text, "x"))
    rows += [(None, "many", None, None, None, None, None)] * 2 + [rows[5], rows[9][:4] + ("other", "other", "x")]
    got = audited(spark.createDataFrame(rows, SCHEMA).repartition(5), "copy").collect()
    want = expected(rows)
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert 100 < sum(not r[-1] for r in want) < len(rows) / 2


def test_many_sources_single_row_and_no_row(spark):
    rows = [(i, f"s{i}", "en", 1, "A", "a", "") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(str, map(tuple, audited(docs, "copy").collect()))) == sorted(map(str, expected(rows)))
    only = manifest(docs.where("doc_id = 7")).first()
    assert only.root == only.subroot == only.leaf and only.path == []
    assert manifest(docs.limit(0)).count() == 0
