"""What was lost between the service, the topic and the archive, found from their logs.

Offset ranges of the commit log are first cut at each other's ends into stretches that do not
overlap. So a message meets one stretch at most, however many batches read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.fields import utc_date
from isobar.operators.archive import archive_read_committed
from isobar.operators.messages import KEYED_OBSERVATIONS_CTE, keyed_observations, parse_observations
from isobar.operators.responses import ACCEPTED_OBSERVATIONS_CTE, classify, ingest_observations, project_observation
from isobar.schemas import RECORD_FIELDS

#: Messages and stretches meet in blocks of so many offsets.
BLOCK = 4096
PLACE = ["topic", "partition"]


def stripped(text: Column) -> Column:
    """Text without white space around it, as the archive's writer stores it."""
    return F.regexp_replace(text, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def committed_batches(stream_commits: DataFrame) -> DataFrame:
    """The offset ranges of all batches that were committed for at least one topic partition."""
    committed = stream_commits.where("committed_at is not null").select("batch_id").distinct()
    return (stream_commits.join(committed, "batch_id", "left_semi").where("end_offset > start_offset")
            .select("batch_id", *PLACE, "start_offset", "end_offset").distinct())


def stretches(ranges: DataFrame, *summaries: Column) -> DataFrame:
    """Cut overlapping ranges into stretches: topic, partition, start_offset, end_offset and ``summaries`` over their ranges."""
    order = Window.partitionBy(*PLACE).orderBy("at")
    ends = ranges.select(*PLACE, F.explode(F.array("start_offset", "end_offset")).alias("at")).distinct()
    cuts = ends.select(*PLACE, "at", F.lead("at").over(order).alias("next"), F.row_number().over(order).alias("n"))
    first = cuts.select(*PLACE, F.col("at").alias("start_offset"), F.col("n").alias("first"))
    last = cuts.select(*PLACE, F.col("at").alias("end_offset"), F.col("n").alias("last"))
    parts = (ranges.join(first, [*PLACE, "start_offset"]).join(last, [*PLACE, "end_offset"])
             .drop("start_offset", "end_offset").withColumn("n", F.explode(F.expr("sequence(first, last - 1)"))))
    return (parts.groupBy(*PLACE, "n").agg(*summaries).join(cuts, [*PLACE, "n"]).drop("n")
            .withColumnsRenamed({"at": "start_offset", "next": "end_offset"}))


def messages_within(messages: DataFrame, spans: DataFrame) -> DataFrame:
    """Messages whose offset lies in one of ``spans`` (which do not overlap), with the other columns of the span."""
    block = F.explode(F.expr(f"sequence(start_offset div {BLOCK}, (end_offset - 1) div {BLOCK})"))
    found = messages.withColumn("block", F.expr(f"offset div {BLOCK}")).join(spans.withColumn("block", block), [*PLACE, "block"])
    return found.where("offset >= start_offset and offset < end_offset").drop("block", "start_offset", "end_offset")


def missing_batches(stream_commits: DataFrame, archive_files: DataFrame) -> DataFrame:
    """batch_id of the batches that were committed and have no file in the archive."""
    kept = archive_files.where("batch_id is not null").select("batch_id")
    committed = stream_commits.where("committed_at is not null").select("batch_id").distinct()
    return committed.join(kept, "batch_id", "left_anti")


def lost_records(messages: DataFrame, stream_commits: DataFrame, archive_files: DataFrame) -> DataFrame:
    """The records of every message that only batches without archive files read.

    ``batch_id`` is the smallest of these batches. Repeated messages and all-null records are kept; a message that a
    batch with files read too is not lost.
    """
    missing = missing_batches(stream_commits, archive_files).withColumn("lost", F.lit(True))
    ranges = committed_batches(stream_commits).join(missing, "batch_id", "left")
    # a stretch without a saved range has missing ones only, so the smallest batch is one of them
    spans = stretches(ranges, F.min("batch_id").alias("batch_id"), F.count(F.when(F.col("lost").isNull(), 1)).alias("saved"))
    lost = messages_within(messages.select(*PLACE, "offset", "value"), spans.where("saved = 0").drop("saved"))
    records = parse_observations(lost, keep=("batch_id", "partition", "offset"))
    return records.withColumn("raw_time", stripped(F.col("raw_time")))


def topic_archive_audit(messages: DataFrame, stream_commits: DataFrame, archive_files: DataFrame,
                        archive_lines: DataFrame) -> DataFrame:
    """Records whose number of copies differs between the committed part of the topic and the archive.

    Both sides are counted in one aggregation, where null equals null and NaN equals NaN, so a record that
    millions of messages share is combined inside each task.
    """
    spans = stretches(committed_batches(stream_commits), F.lit(1).alias("read")).drop("read")
    read = parse_observations(messages_within(messages.select(*PLACE, "offset", "value"), spans))
    stored = archive_read_committed(archive_files, archive_lines).select(*RECORD_FIELDS)
    both = (read.withColumns({"t": F.lit(1), "a": F.lit(0)}).unionByName(stored.withColumns({"t": F.lit(0), "a": F.lit(1)}))
            .withColumn("raw_time", stripped(F.col("raw_time"))))
    return (both.groupBy(*RECORD_FIELDS).agg(F.sum("t").alias("topic_copies"), F.sum("a").alias("archive_copies"))
            .where("topic_copies <> archive_copies"))


def lost_observations(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Accepted observations, by place and local time text, that no message of the topic has, with the message to publish.

    Of several attempts with one observation the first fetched one counts. Other fields of messages don't matter.
    """
    accepted = ingest_observations(responses).where("raw_time is not null")
    row = F.struct("timestamp", "response_id", "temperature", "weathercode", "is_day", "value")
    first = accepted.groupBy("location_id", "raw_time").agg(F.min_by(row, F.struct("timestamp", "response_id")).alias("r"))
    sent = keyed_observations(messages).where("location_id is not null and raw_time is not null").select("location_id", "raw_time").distinct()
    return (first.join(sent, ["location_id", "raw_time"], "left_anti")
            .select("location_id", "raw_time", "r.response_id", "r.timestamp", "r.temperature", "r.weathercode", "r.is_day", "r.value"))


def delivery_losses_daily(responses: DataFrame, messages: DataFrame, stream_commits: DataFrame,
                          archive_files: DataFrame) -> DataFrame:
    """Per day of the first poll, how many accepted observations reached the topic, a committed batch and the archive.

    An observation is a place with a local time text and counts once, however often it was polled, published or read.
    Observations without a poll slot have no day and are left out.
    """
    accepted = project_observation(classify(responses).where("outcome = 'ok'"), keep=("location_id", "scheduled_at"))
    observed = (accepted.where("raw_time is not null").groupBy("location_id", "raw_time")
                .agg(F.min("scheduled_at").alias("first_slot")).where("first_slot is not null"))
    filed = archive_files.where("batch_id is not null").select("batch_id").distinct().withColumn("filed", F.lit(1))
    ranges = committed_batches(stream_commits).join(filed, "batch_id", "left")
    spans = stretches(ranges, F.count("filed").alias("filed"))
    block = F.explode(F.expr(f"sequence(start_offset div {BLOCK}, (end_offset - 1) div {BLOCK})"))
    sent = (keyed_observations(messages, keep=("topic",)).where("location_id is not null and raw_time is not null")
            .select(*PLACE, "offset", "location_id", "raw_time", F.expr(f"offset div {BLOCK}").alias("block")))
    read = sent.alias("m").join(spans.withColumn("block", block).alias("s"), F.expr(
        "m.topic = s.topic and m.partition = s.partition and m.block = s.block and offset >= start_offset and offset < end_offset"), "left")
    step = F.when(F.col("filed").isNull(), 1).when(F.col("filed") == 0, 2).otherwise(3)
    reached = read.groupBy("location_id", "raw_time").agg(F.max(step).alias("step"))
    return (observed.join(reached, ["location_id", "raw_time"], "left").groupBy(utc_date(F.col("first_slot")).alias("day"))
            .agg(F.count("*").alias("accepted"), *[F.count(F.when(F.col("step") >= n, 1)).alias(name)
                                                   for n, name in enumerate(("published", "committed", "archived"), 1)]))


# ---------------------------------------------------------------------------
# Result SQL (DuckDB)

_STRIPPED = r"regexp_replace(raw_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

_BATCHES_CTE = KEYED_OBSERVATIONS_CTE + r""", committed AS (
  SELECT DISTINCT batch_id FROM stream_commits WHERE committed_at IS NOT NULL
), ranges AS (
  SELECT s.*, s.batch_id IN (SELECT batch_id FROM archive_files WHERE batch_id IS NOT NULL) AS saved
  FROM stream_commits s JOIN committed USING (batch_id)
)"""

RESTORE_MISSING_BATCHES_SQL = "WITH " + _BATCHES_CTE + f""", lost AS (
  SELECT r.partition, m."offset", MIN(r.batch_id) AS batch_id
  FROM messages m JOIN ranges r ON m.topic = r.topic AND m.partition = r.partition
    AND m."offset" >= r.start_offset AND m."offset" < r.end_offset
  GROUP BY 1, 2 HAVING NOT bool_or(r.saved)
)
SELECT l.batch_id, k.partition, k."offset", k."timestamp", k.temperature, k.weathercode, k.is_day, {_STRIPPED} AS raw_time
FROM lost l JOIN keyed k USING (partition, "offset")"""

REPUBLISH_LOST_OBSERVATIONS_SQL = "WITH " + KEYED_OBSERVATIONS_CTE + ", " + ACCEPTED_OBSERVATIONS_CTE + r""", ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY location_id, raw_time ORDER BY "timestamp", response_id) AS rk
  FROM accepted WHERE raw_time IS NOT NULL
)
SELECT location_id, raw_time, response_id, "timestamp", temperature, weathercode, is_day FROM ranked r
WHERE rk = 1 AND NOT EXISTS (SELECT 1 FROM keyed k WHERE k.location_id = r.location_id AND k.raw_time = r.raw_time)"""


DELIVERY_LOSSES_DAILY_SQL = "WITH " + _BATCHES_CTE + ", " + ACCEPTED_OBSERVATIONS_CTE + r""", observed AS (
  SELECT a.location_id, a.raw_time, MIN(c.scheduled_at) AS first_slot
  FROM accepted a JOIN classified c USING (response_id) WHERE a.raw_time IS NOT NULL GROUP BY 1, 2
), reached AS (
  SELECT k.location_id, k.raw_time, MAX(CASE WHEN r.batch_id IS NULL THEN 1 WHEN r.saved THEN 3 ELSE 2 END) AS step
  FROM keyed k LEFT JOIN ranges r ON r.partition = k.partition AND k."offset" >= r.start_offset AND k."offset" < r.end_offset
  GROUP BY 1, 2
)
SELECT CAST(timezone('UTC', first_slot) AS DATE) AS day, COUNT(*) AS accepted, COUNT(step) AS published,
  COUNT(*) FILTER (WHERE step >= 2) AS committed, COUNT(*) FILTER (WHERE step = 3) AS archived
FROM observed LEFT JOIN reached USING (location_id, raw_time) WHERE first_slot IS NOT NULL GROUP BY 1"""
