"""The corpus jobs over a folder of stored tables, one function of (spark, folder) for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm import (decontaminate, language_model, line_index, ngram_join, packing, quality_model, quality_rules, search,
                        substring_dedup, suffix_dedup, toxicity, warc)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int, part: int) -> Column:
    """Whether a document belongs to the held-out part, by a checksum of its id; rows without an id do not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == part, F.lit(False))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that repeat 50 words or more of an earlier one: doc_id, spans of words, and the documents repeated."""
    found = suffix_dedup.repeated_passages(_table(spark, base_dir, "documents"))
    return found.select("doc_id", "spans", "sources")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document under a trigram model, learned from nine tenths of them, next to plain word frequencies."""
    docs = _table(spark, base_dir, "documents")
    model = language_model.train(docs.where(~_fold(10, 0)))
    return language_model.scored(docs, model).withColumn("held_out", _fold(10, 0))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity."""
    return toxicity.toxicity_scores(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents chained by a similarity of 0.9 on three-word shingles."""
    found = ngram_join.near_duplicates(_table(spark, base_dir, "documents"), shingle_words=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token sequences of at most 2048."""
    return packing.packed(_table(spark, base_dir, "documents"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document judged by plain rules and by the distance of its histograms from those of its language."""
    return quality_rules.quality_verdicts(_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score; a quarter of the labels is held out from training."""
    labels = _table(spark, base_dir, "labels").where(~_fold(4, 2))
    scores = quality_model.quality_scores(_table(spark, base_dir, "documents"), labels)
    return scores.select("doc_id", "score", "predicted", _fold(4, 2).alias("held_out"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list what reading them back finds."""
    return warc.archived_pages(spark, _table(spark, base_dir, "pages"))


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document when 50-word windows that an earlier one holds are cut."""
    return substring_dedup.deduplicated_digests(_table(spark, base_dir, "documents"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document lie in ten-word windows of benchmark items, and in which items."""
    found = decontaminate.benchmark_hits(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document when lines that an earlier one has are dropped."""
    docs = _table(spark, base_dir, "documents")
    index = line_index.inserted(line_index.empty_index(spark), docs)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return line_index.deduplicated(index, docs).select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.ranked_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
