"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, base_dir) and returns a table, which is written and
read again as the next stage's documents. All but the last return the columns of
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm import decontaminate, ngram_join, packing, quality_model, suffix_dedup
from isobar.llm.jobs import KEY, stored, text_key


def _only(docs: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    return docs.withColumn(KEY, text_key()).join(keys.select(KEY), KEY, how).select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts that the quality model rejects; of repeated ids each text is judged on its own."""
    scores = quality_model.quality_scores(docs, spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet"), threshold=0.5)
    return _only(docs, scores.where("predicted = 0"), "left_anti")


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near copies (0.8 on five-word shingles), and one of repeated rows.

    A text without an id is kept only where no text of its group has one.
    """
    found = stored(ngram_join.near_duplicates(docs, shingle_words=5, percent=80), "near-duplicates")
    lowest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", KEY))
    first = found.where("n_shingles > 0").groupBy("group_id").agg(lowest.alias("first")).select(f"first.{KEY}")
    alone = found.where("n_shingles = 0").select(KEY)
    return _only(docs, first.union(alone)).withColumn(KEY, text_key()).dropDuplicates([KEY]).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds.

    Rows without an id, null and empty texts stay as they are; a text left without words goes.
    """
    return suffix_dedup.without_passages(docs, suffix_dedup.repeated_passages(docs))


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold ten or more consecutive words of a benchmark item, or a whole shorter item.

    Repeated rows and rows without an id are judged like others; null and empty texts stay.
    """
    items = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    return _only(docs, decontaminate.benchmark_hits(docs, items).where("n_hit > 0"), "left_anti")


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place every document, repeated and empty ones too, in token sequences of at most 2048."""
    return packing.packed(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"pipeline-{name}")
    return docs
