"""Steps that the text jobs share: stored intermediate tables, Arrow functions on workers, document keys."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.session import scratch_path, ship_package

#: Joins with texts use this column beside doc_id, so rows that repeat an id with another text stay apart.
KEY = "_text_key"
#: Folders of the tables that this process has stored and not dropped.
_written: set[str] = set()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps restart from the files when an executor is lost. The JVM is then asked to collect
    garbage, because shuffle files of the finished step are only deleted once its plan is collected.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    spark.sparkContext._jvm.System.gc()
    _written.add(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def dropped(table: DataFrame) -> None:
    """Delete a table that ``stored`` wrote in this process, once all that reads it is stored itself."""
    path = table.stored_at
    if path in _written:
        _written.remove(path)
        jvm, context = table.sparkSession.sparkContext._jvm, table.sparkSession.sparkContext._jsc
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context.hadoopConfiguration()).delete(folder, True)


def on_workers(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
               schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable in the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def text_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id and text with the key that joins results back to them; other columns are left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       text_key().alias(KEY))


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder, as a plain path where that is a mounted folder, else a URI."""
    return re.sub(r"^file:/*", "/", scratch_path(spark, name))


def hashed_sample(table: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``table``, those with the smallest hash of doc_id.

    Hashes too large for the sample are left out first, so all partitions together sort and send about
    ``rows`` rows, not each of them.
    """
    total = table.count()
    share = (rows + 10 * rows ** 0.5) / max(total, 1)
    chosen = table if share >= 1 else table.where(F.xxhash64("doc_id") < int((share * 2 - 1) * 2 ** 63))
    return chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
