"""The CSV archive sink of the observation stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from isobar.sinks.storage import checkpoint_has_commits, has_entries

# Writer options: the sink's defaults (no header, backslash escapes, trimmed
# values), spelled out so a reader can match them.
CSV_WRITE_OPTIONS = {"header": "false", "escape": "\\"}


class CheckpointMismatch(RuntimeError):
    """A fresh checkpoint paired with an output folder that already holds data."""


def check_archive_paths(spark, output_path: str, checkpoint_path: str) -> None:
    """Refuse a new checkpoint over a non-empty archive.

    The file sink skips batch ids it already holds, so a fresh checkpoint writing
    into an old archive would silently drop data.
    """
    if output_path.rstrip("/") == checkpoint_path.rstrip("/"):
        raise CheckpointMismatch("output and checkpoint must be separate folders")
    if not checkpoint_has_commits(spark, checkpoint_path) and has_entries(spark, output_path):
        raise CheckpointMismatch(
            f"checkpoint {checkpoint_path} is new but archive {output_path} is not empty")


def start_csv_archive(records: DataFrame, output_path: str, checkpoint_path: str,
                      interval: str | None = "10 seconds", available_now: bool = False,
                      query_name: str | None = None) -> StreamingQuery:
    """Append each micro-batch of records as headerless CSV, exactly once via the checkpoint.

    ``interval`` is the processing-time trigger; ``available_now`` instead drains
    what the source holds at start and stops (a bounded replay).
    """
    spark = records.sparkSession
    check_archive_paths(spark, output_path, checkpoint_path)
    writer = (records.writeStream.format("csv").options(**CSV_WRITE_OPTIONS)
              .option("path", output_path).option("checkpointLocation", checkpoint_path)
              .outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()
