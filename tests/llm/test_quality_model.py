import os

import numpy as np
from pyspark.sql import functions as F

from isobar.llm.quality_model import FIGURES, fit, quality_scores


def test_tables_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x[:3000], y[:3000], pairs=1)
    assert (0, 1) in model.tables or (1, 0) in model.tables
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 2
    got = quality_scores(docs, labels.where(~held_out)).join(labels, "doc_id").where(held_out).select("score", "predicted", "quality").collect()
    good, bad = ([r for r in got if r.quality == q] for q in (1, 0))
    assert np.mean([g.score > b.score for g in good for b in bad[:100]]) > 0.97
    assert np.mean([r.predicted for r in good]) > 0.97 and np.mean([r.predicted for r in bad]) < 0.2


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, "", 1), (None, "a b", 1), (2, "x " * 50000, 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (2, 1), (2, 1), (None, 0)], "doc_id long, quality int")
    assert all(0 < r.score < 1 for r in quality_scores(docs, labels).collect())
    assert quality_scores(docs.limit(0), labels.limit(0)).count() == 0
    assert len(FIGURES) == 14
