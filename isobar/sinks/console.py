"""Console preview of a stream.

Spark's ``console`` sink sends every row of a batch to the driver before
printing. The preview instead prints from ``foreachBatch`` with ``show``, which
only fetches the rows it prints, so it is safe on large batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def preview_batch(num_rows: int = 20, truncate: bool = True, printer=print, counts_path: str | None = None):
    def show(batch: DataFrame, batch_id: int) -> None:
        printer(f"-------------------------------------------\nBatch: {batch_id}\n"
                "-------------------------------------------")
        batch.show(num_rows, truncate)
        if counts_path:  # counted apart, since show stops reading once it has its rows
            rows = F.count(F.lit(1))
            (batch.agg(F.lit(batch_id).cast("bigint").alias("batch_id"), rows.alias("rows"),
                       F.least(rows, F.lit(num_rows)).alias("shown"))
             .write.mode("overwrite").parquet(f"{counts_path}/batch={batch_id}"))
    return show


def start_console_preview(records: DataFrame, num_rows: int = 20, truncate: bool = True,
                          available_now: bool = False, checkpoint_path: str | None = None,
                          query_name: str | None = None, counts_path: str | None = None) -> StreamingQuery:
    """Print the first rows of each micro-batch; runs as soon as data arrives.

    With ``counts_path``, each batch's id, rows and rows shown are written there.
    """
    show = preview_batch(num_rows, truncate, counts_path=counts_path)
    writer = records.writeStream.foreachBatch(show).outputMode("append")
    if checkpoint_path:
        writer = writer.option("checkpointLocation", checkpoint_path)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
