import os

import numpy as np
from pyspark.sql import functions as F

from isobar.llm.toxicity import fit_chain, toxicity_scores


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 1
    got = toxicity_scores(docs, labels.where(~held_out)).withColumnRenamed("toxic", "found").join(labels, "doc_id").where(held_out).collect()
    toxic, clean = ([r.found for r in got if r.toxic == t] for t in (1, 0))
    assert np.mean(toxic) > 0.9, np.mean(toxic)
    assert np.mean(clean) < 0.01, np.mean(clean)


def test_later_categories_use_earlier_ones():
    rng = np.random.default_rng(2)
    first, second = rng.random(2000) < 0.5, rng.random(2000) < 0.5
    docs = [np.unique(np.array([10 + a, 20 + b, *rng.integers(100, 200, 5)], np.uint32)) for a, b in zip(first, second)]
    chain = fit_chain(docs, np.column_stack((first, second, first & second)).astype(float))
    assert [len(w) - len(chain.features) for w in chain.weights] == [1, 2, 3]
    assert chain.weights[2][-2] > 0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, "", 1), (None, "a b.", 1), (2, "x, " * 50000, 1)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(1, None, 1), (2, 1, 0), (2, 1, 0), (None, 0, 0)], "doc_id long, quality int, toxic int")
    assert toxicity_scores(docs, labels).count() == 4
    assert toxicity_scores(docs.limit(0), labels.limit(0)).count() == 0
