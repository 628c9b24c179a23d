"""The stages from documents to training sequences, each on small made-up tables."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in rows], SCHEMA)


def texts(df):
    return sorted((str((r.doc_id, r.text)) for r in df.collect()))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark items; good documents are sentences, bad ones repeat a symbol."""
    rng = random.Random(2)
    base = str(tmp_path_factory.mktemp("tables"))
    items = [(i, " ".join(f"item{i}word{j}" for j in range(15))) for i in range(5)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    words = "the quick brown fox jumps over a lazy dog while rain falls on green hills and people walk home".split()
    docs = [(i, " ".join(rng.choice(words) for _ in range(60)) if i % 2 else "#$ " * 40 + str(i)) for i in range(400)]
    return base, docs


def test_unrelated_texts_with_null_or_repeated_ids_stay(spark):
    near = " ".join(f"n{i}" for i in range(100))
    stay = [(None, "red apples grow on old trees"), (None, "the night train leaves at nine"), (None, "so short"),
            (7, "a river runs through the valley"), (7, "seven boats lie in the harbour"), (None, None), (3, " "), (5, near + " end")]
    docs = frame(spark, stay + [(None, near), (9, near), stay[0], stay[3]])
    assert texts(pipeline.one_of_each(spark, docs, "")) == sorted(map(str, stay))


def test_only_bad_texts_go(spark, folder):
    base, docs = folder
    more = [(901, docs[1][1]), (901, docs[2][1]), (None, docs[3][1])]  # one id with a good and a bad text
    left = {r.text for r in pipeline.good_documents(spark, frame(spark, docs + more), base).where("doc_id % 2 = 1 or doc_id is null").collect()}
    kept = pipeline.good_documents(spark, frame(spark, docs + more), base).collect()
    assert {t for i, t in docs if i % 2} <= left and docs[2][1] not in {r.text for r in kept}
    assert sum(r.doc_id == 901 for r in kept) == 1


def test_passages_and_benchmark_are_removed(spark, folder):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = frame(spark, [(1, "first " + passage), (2, passage + " last"), (3, "clean text"), (None, passage), (4, None), (5, "")])
    assert texts(pipeline.without_repeated_passages(spark, docs, "")) == sorted(map(str, [
        (1, "first " + passage), (2, "last"), (3, "clean text"), (None, passage), (4, None), (5, "")]))
    leak = " ".join(f"item2word{j}" for j in range(2, 13))
    docs = frame(spark, [(1, f"a {leak} b"), (2, "item2word1 item2word2 alone"), (3, None), (None, leak)])
    assert texts(pipeline.without_benchmark(spark, docs, folder[0])) == sorted(map(str, [(2, "item2word1 item2word2 alone"), (3, None)]))


def test_stages_keep_columns_and_take_no_rows(spark, folder):
    docs = frame(spark, [(1, "a")]).withColumnRenamed("lang", "score").limit(0)
    for name, stage in pipeline.STAGES:
        out = stage(spark, docs, folder[0])
        assert out.count() == 0 and (name == "packing" or out.columns == docs.columns)
