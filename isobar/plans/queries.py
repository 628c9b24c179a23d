"""Named queries over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Batch queries are lazy;
streaming queries run their stream to completion over the stored topic (a
bounded replay) and return what the sink holds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from isobar.operators import archive as A
from isobar.operators import clocks as CL
from isobar.operators import forecasts as FC
from isobar.operators import locations as L
from isobar.operators import messages as M
from isobar.operators import models as ML
from isobar.operators import observations as O
from isobar.operators import repairs as RP
from isobar.operators import reports as RE
from isobar.operators import responses as R
from isobar.operators import restatements as RS
from isobar.operators import series as S
from isobar.operators import recovery as RC
from isobar.operators import wind as W
from isobar.plans import recovery as PR
from isobar.plans import tables as T
from isobar.session import scratch_path
from isobar.sinks.topic import publish_file_topic
from isobar.sources.archive import key_schema, read_archive
from isobar.sources.tables import read_table
from pyspark.sql import functions as F
from isobar.sources.topic import TopicSource, file_topic
from isobar.streaming import archive as SA
from isobar.streaming import jobs as SJ
from isobar.streaming.runner import run_queries
from pyspark.sql.types import IntegerType, LongType, StringType, StructField


def stored_topic(base_dir: str, **kw) -> TopicSource:
    """The stored messages table, one file or a folder of part files, read as a file topic."""
    return file_topic(f"{base_dir.rstrip('/')}/messages.parquet*", **kw)


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _keyed(spark, base_dir):
    return M.keyed_observations(_t(spark, base_dir, "messages"))


def _dedup(spark, base_dir):
    return M.dedup_observations(_keyed(spark, base_dir))


def _times(spark, base_dir):
    return M.observation_times(_keyed(spark, base_dir))


def _stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where a job reads its input in several branches (the day-bucketed sequence
    jobs join per-day summaries back to the rows): the topic is parsed and
    deduplicated once instead of once per branch, and lost executors recompute from
    the stored copy, not from the topic.
    """
    return _written(df, "stored")


def _daily(spark, base_dir):
    return O.daily_temperature_summary(_dedup(spark, base_dir))


def _hourly(spark, base_dir):
    return O.hourly_temperature(_dedup(spark, base_dir))


# --- responses -------------------------------------------------------------

def ingest_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the ingest job over the logged responses: record them once, write rejects, publish messages.

    Returns the accepted observations with their message value; the messages go to a
    file topic and the rejects to their own table under the checkpoint folder.
    """
    from isobar.plans.ingest import ingest_job
    root = scratch_path(spark, "ingest")
    topic = os.path.join(root, "topic")
    accepted = ingest_job(_t(spark, base_dir, "responses"), lambda m: publish_file_topic(m, topic),
                          os.path.join(root, "rejects"), staged_path=os.path.join(root, "responses"))
    return accepted.select("response_id", "location_id", "timestamp", "temperature", "weathercode", "is_day",
                           "raw_time", "value")


def classify_responses(spark, base_dir):
    return R.classify_responses(_t(spark, base_dir, "responses"))


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as its own table under the checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def quarantine_rejected_responses(spark, base_dir):
    """Unusable attempts, written to their own reject table apart from accepted observations."""
    return _written(R.quarantine_rejected_responses(_t(spark, base_dir, "responses")), "rejected_responses")


def _attempts(spark, base_dir):
    return R.classified_attempts(_t(spark, base_dir, "responses"), *R.ATTEMPT_COLUMNS)


def refetch_failed_responses(spark, base_dir):
    """Retry every failed poll slot once, answered by the logged retries, and sum up each slot."""
    from isobar.plans.ingest import replay_retries
    attempts = replay_retries(_t(spark, base_dir, "responses"), _t(spark, base_dir, "locations"),
                              _stored(_attempts(spark, base_dir)), scratch_path(spark, "retries"))
    return R.fetch_outcomes(attempts)


def retry_effectiveness(spark, base_dir):
    return R.retry_effectiveness(R.fetch_outcomes(_attempts(spark, base_dir)))


def response_outcome_rollup(spark, base_dir):
    return R.response_outcome_rollup(_t(spark, base_dir, "responses"))


def location_error_rates(spark, base_dir):
    return R.location_error_rates(_t(spark, base_dir, "responses"), _t(spark, base_dir, "locations"))


def top_failing_locations(spark, base_dir):
    return R.top_failing_locations(_t(spark, base_dir, "responses"))


def poll_slot_coverage(spark, base_dir):
    return R.poll_slot_coverage(_t(spark, base_dir, "responses"), _t(spark, base_dir, "locations"))


def fetch_latency_quantiles(spark, base_dir):
    return R.fetch_latency_quantiles(_t(spark, base_dir, "responses"))


def upsert_ingested_observations(spark, base_dir):
    accepted = R.ingest_observations(_t(spark, base_dir, "responses"))
    return T.merge_ingested_observations(spark, accepted, scratch_path(spark, "ingested"), version=0)


# --- single transforms of the ingest and archive paths --------------------------

def decode_value(spark, base_dir):
    """Every message value as UTF-8 text (null for null or invalid bytes), with its position."""
    return M.decode_value(_t(spark, base_dir, "messages"), keep=("partition", "offset"))


def parse_messages(spark, base_dir):
    """Every message value parsed into the five typed record fields, with its position."""
    return M.parse_messages(M.decode_value(_t(spark, base_dir, "messages"), keep=("partition", "offset")),
                            keep=("partition", "offset"))


def flatten_payload(spark, base_dir):
    """The parsed record as top-level columns after the kept position columns."""
    return M.flatten_payload(parse_messages(spark, base_dir), keep=("partition", "offset"))


def filter_status_ok(spark, base_dir):
    """Logged attempts answered with status 200 (copies included)."""
    return R.filter_status_ok(_t(spark, base_dir, "responses")).select(
        "response_id", "location_id", "scheduled_at", "attempt", "status")


def extract_current(spark, base_dir):
    """Each distinct attempt's current_weather value, as JSON text (null when absent or unparsable)."""
    return (R.extract_current(_t(spark, base_dir, "responses"))
            .select("response_id", "location_id", F.to_json("current").alias("current_json"))
            .dropDuplicates(["response_id"]))


def filter_has_current(spark, base_dir):
    """Distinct attempts whose body holds a present, truthy current_weather."""
    classified = R.classify(_t(spark, base_dir, "responses"))
    return R.filter_has_current(classified).select("response_id", "location_id", "outcome").dropDuplicates(["response_id"])


def project_observation(spark, base_dir):
    """Usable attempts projected to the five record fields, the fetch time as ingest clock."""
    accepted = R.classify(_t(spark, base_dir, "responses")).where(F.col("outcome") == "ok")
    return R.project_observation(accepted).dropDuplicates(["response_id"])


def stamp_ingest_time(spark, base_dir):
    """Distinct attempts stamped with their ingest clock (the fetch time)."""
    return R.stamp_ingest_time(R.distinct_attempts(_t(spark, base_dir, "responses"))).select(
        "response_id", "location_id", "timestamp")


def encode_messages(spark, base_dir):
    """Usable attempts encoded as topic messages: decimal place key and JSON record value."""
    return R.encode_messages(project_observation(spark, base_dir), keep=("response_id",))


def poll_locations_stream(spark, base_dir, rounds: int | None = None):
    """Poll every enabled place for every logged slot as a stream, answered from the response log.

    A round polls all slots of 30 days. With ``rounds``, only that many rounds of one hour each are
    polled, from the start of the log. The first attempts logged for the slots are the answers, so the
    stream runs without a network. Returns the recorded responses.
    """
    from isobar.plans.ingest import from_log, start_poll_stream
    root = scratch_path(spark, "poll")
    recorded, rejects, topic, checkpoint = (os.path.join(root, n) for n in ("responses", "rejects", "topic", "checkpoint"))
    log = _t(spark, base_dir, "responses").where("attempt = 1")
    first, last = log.agg(F.unix_micros(F.date_trunc("hour", F.min("scheduled_at"))),
                          F.unix_micros(F.max("scheduled_at"))).first()
    first, last = first or 0, last or 0
    span = 3_600_000_000 * (1 if rounds is not None else 24 * 30)

    def slots_of(n: int) -> DataFrame:
        begin, end = (F.timestamp_micros(F.lit(first + i * span)) for i in (n, n + 1))
        return log.where((F.col("scheduled_at") >= begin) & (F.col("scheduled_at") < end)).select("scheduled_at").distinct()

    for _ in range((last - first) // span + 1 if rounds is None else rounds):
        run_queries([start_poll_stream(
            spark, _t(spark, base_dir, "locations"), from_log(log), recorded, checkpoint, rejects,
            publish=lambda messages: publish_file_topic(messages, topic),
            slots_of=slots_of, one_round=True)])
    return spark.read.parquet(recorded)


# --- locations -------------------------------------------------------------

def build_request_urls(spark, base_dir):
    return L.build_request_urls(_t(spark, base_dir, "locations"))


def validate_locations(spark, base_dir):
    return L.validate_locations(_t(spark, base_dir, "locations"))


def duplicate_locations(spark, base_dir):
    return L.duplicate_locations(_t(spark, base_dir, "locations"))


def nearby_location_components(spark, base_dir):
    return L.nearby_location_components(_t(spark, base_dir, "locations"))


def grid_cell_daily_mean(spark, base_dir):
    return L.grid_cell_daily_mean(_dedup(spark, base_dir), _t(spark, base_dir, "locations"))


def neighbor_outliers(spark, base_dir):
    return L.neighbor_outliers(_hourly(spark, base_dir), _t(spark, base_dir, "locations"))


# --- messages --------------------------------------------------------------

def keyed_observations(spark, base_dir):
    return _keyed(spark, base_dir)


def dedup_observations(spark, base_dir):
    return _dedup(spark, base_dir)


def publish_latency(spark, base_dir):
    return M.publish_latency(_keyed(spark, base_dir))


def message_fault_report(spark, base_dir):
    return M.message_fault_report(_t(spark, base_dir, "messages"))


def quarantine_bad_messages(spark, base_dir):
    """Messages without a usable field, written to their own quarantine table apart from the archive."""
    return _written(M.quarantine_bad_messages(_t(spark, base_dir, "messages")), "quarantined_messages")


def schema_drift_report(spark, base_dir):
    return M.schema_drift_report(_t(spark, base_dir, "messages"))


def key_heavy_hitters(spark, base_dir):
    return M.key_heavy_hitters(_t(spark, base_dir, "messages"))


def duplicate_publishes(spark, base_dir):
    return M.duplicate_publishes(_t(spark, base_dir, "messages"))


def late_messages(spark, base_dir):
    return M.late_messages(_t(spark, base_dir, "messages"))


def latest_observation_per_location(spark, base_dir):
    from isobar.streaming.observations import best_conditions
    dedup = _dedup(spark, base_dir)
    return best_conditions(dedup).select(*SJ.CONDITIONS_COLUMNS)


def observations_table_by_day(spark, base_dir):
    path = scratch_path(spark, "observations_by_day")
    T.write_observations_by_day(T.observations_by_day(_t(spark, base_dir, "messages")), path)
    return T.read_observations_by_day(spark, path)


# --- observation analytics --------------------------------------------------

def hourly_temperature(spark, base_dir):
    return _hourly(spark, base_dir)


def daily_temperature_summary(spark, base_dir):
    return _daily(spark, base_dir)


def day_night_spread(spark, base_dir):
    return O.day_night_spread(_dedup(spark, base_dir))


def weathercode_daily_mode(spark, base_dir):
    return O.weathercode_daily_mode(_dedup(spark, base_dir))


def weathercode_frequency(spark, base_dir):
    return O.weathercode_frequency(_dedup(spark, base_dir))


def temperature_zscore_anomalies(spark, base_dir):
    return O.temperature_zscore_anomalies(_dedup(spark, base_dir))


def frost_days_monthly(spark, base_dir):
    return O.frost_days_monthly(_daily(spark, base_dir))


def top_hottest_places_daily(spark, base_dir):
    return O.top_hottest_places_daily(_daily(spark, base_dir))


def approx_temperature_quantiles(spark, base_dir):
    return O.approx_temperature_quantiles(_dedup(spark, base_dir))


def approx_distinct_reporting_places(spark, base_dir):
    return O.approx_distinct_reporting_places(_t(spark, base_dir, "messages"))


def observation_sample(spark, base_dir):
    return O.observation_sample(_dedup(spark, base_dir))


def observation_freshness(spark, base_dir):
    return O.observation_freshness(_dedup(spark, base_dir), _t(spark, base_dir, "locations"))


def location_last_seen(spark, base_dir):
    keyed = _keyed(spark, base_dir)
    return O.location_last_seen(M.dedup_observations(keyed), keyed, _t(spark, base_dir, "locations"))


def poll_redundancy(spark, base_dir):
    return O.poll_redundancy(_keyed(spark, base_dir))


def daily_coverage(spark, base_dir):
    return O.daily_coverage(_times(spark, base_dir))


def temperature_spikes(spark, base_dir):
    return S.temperature_spikes(_stored(_dedup(spark, base_dir)))


def stuck_readings(spark, base_dir):
    return S.stuck_readings(_stored(_dedup(spark, base_dir)))


def reporting_gaps(spark, base_dir):
    return S.reporting_gaps(_stored(_times(spark, base_dir)))


def reporting_sessions(spark, base_dir):
    return S.reporting_sessions(_stored(_times(spark, base_dir)))


def rolling_24h_mean(spark, base_dir):
    return S.rolling_24h_mean(_stored(_dedup(spark, base_dir)))


def gap_fill_hourly(spark, base_dir):
    return S.gap_fill_hourly(_stored(_hourly(spark, base_dir)))


def heat_wave_runs(spark, base_dir):
    return S.heat_wave_runs(_daily(spark, base_dir))


def code_transition_counts(spark, base_dir):
    return S.code_transition_counts(_stored(_dedup(spark, base_dir)))


def precipitation_episodes(spark, base_dir):
    return S.precipitation_episodes(_stored(_dedup(spark, base_dir)))


# --- models ----------------------------------------------------------------

def temperature_nowcast(spark, base_dir):
    return ML.temperature_nowcast(_stored(_hourly(spark, base_dir)))


def reading_anomaly_model(spark, base_dir):
    return ML.reading_anomaly_scores(_stored(_dedup(spark, base_dir)))


def location_profile_clusters(spark, base_dir):
    return ML.location_profile_clusters(_stored(ML.location_profiles(_stored(_dedup(spark, base_dir)))))


# --- archive and checkpoint audits ------------------------------------------

def archive_read_committed(spark, base_dir):
    return A.archive_read_committed(_t(spark, base_dir, "archive_files"), _t(spark, base_dir, "archive_lines"))


def archive_compaction(spark, base_dir):
    records = archive_read_committed(spark, base_dir)
    path = scratch_path(spark, "archive_compacted")
    A.write_compacted(A.archive_compaction(records), path)
    return spark.read.parquet(path)


def archive_line_errors(spark, base_dir):
    return A.archive_line_errors(_t(spark, base_dir, "archive_files"), _t(spark, base_dir, "archive_lines"))


def orphan_archive_files(spark, base_dir):
    return A.orphan_archive_files(_t(spark, base_dir, "archive_files"), _t(spark, base_dir, "archive_lines"))


def consumer_lag(spark, base_dir):
    return A.consumer_lag(_t(spark, base_dir, "messages"), _t(spark, base_dir, "stream_commits"))


def batch_throughput(spark, base_dir):
    return A.batch_throughput(_t(spark, base_dir, "stream_commits"))


def checkpoint_offset_audit(spark, base_dir):
    return A.checkpoint_offset_audit(_t(spark, base_dir, "stream_commits"))


def checkpoint_manifest_reconcile(spark, base_dir):
    return A.checkpoint_manifest_reconcile(_t(spark, base_dir, "stream_commits"), _t(spark, base_dir, "archive_files"))


# --- streaming -------------------------------------------------------------

def archive_observations(spark, base_dir, preview_rows: int = 20):
    """Archive the stored topic (bounded replay) and read the archive back."""
    out, ckpt = SA.archive_paths(scratch_path(spark, "archive"))
    SA.archive_job(spark, stored_topic(base_dir), out, ckpt, preview_rows=preview_rows, available_now=True)
    return read_archive(spark, out)


def archive_restart(spark, base_dir):
    """Stop the archive at its committed offsets, restart it, and return what the restart added."""
    root = scratch_path(spark, "archive_restart")
    resume = SA.archive_across_restart(_t(spark, base_dir, "messages"), _t(spark, base_dir, "stream_commits"), root)
    keep = key_schema(StructField("topic", StringType()), StructField("partition", IntegerType()), StructField("offset", LongType()))
    archive = read_archive(spark, SA.archive_paths(root)[0], keep)
    return (archive.join(F.broadcast(resume), ["topic", "partition"], "left")
            .where(F.col("offset") >= F.coalesce("resume_offset", F.lit(0))).select(*archive.drop("topic").columns))


def archive_backlog_throttled(spark, base_dir, max_offsets_per_batch: int = 100_000, records_per_file: int = 10_000):
    """Archive the whole backlog with at most ``max_offsets_per_batch`` records in a micro-batch.

    A file topic is capped by files, so the stored topic is first laid out in log files of bounded size.
    """
    log = os.path.join(scratch_path(spark, "topic"), "log")
    records_per_file = min(records_per_file, max_offsets_per_batch)
    publish_file_topic(_t(spark, base_dir, "messages"), log, records_per_file=records_per_file)
    topic = file_topic(log, max_offsets_per_trigger=max_offsets_per_batch, records_per_file=records_per_file)
    out, ckpt = SA.archive_paths(scratch_path(spark, "archive_throttled"))
    SA.archive_job(spark, topic, out, ckpt, preview_rows=0, available_now=True)
    return read_archive(spark, out)


def console_preview(spark, base_dir, num_rows: int = 20):
    """Print a preview of each micro-batch while the archive runs; returns rows and rows shown per batch."""
    root = scratch_path(spark, "console_preview")
    counts = os.path.join(root, "counts")
    run_queries(SA.start_archive(spark, stored_topic(base_dir), *SA.archive_paths(root), preview_rows=num_rows,
                                 available_now=True, preview_counts=counts))
    return spark.read.parquet(counts).select("batch_id", "rows", "shown")


def stream_dedup_observations(spark, base_dir):
    stream = SJ.dedup_observations_stream(spark, stored_topic(base_dir))
    return spark.read.parquet(SJ.run_to_table(stream, scratch_path(spark, "stream_dedup")))


def stream_enrich_locations(spark, base_dir):
    stream = SJ.enriched_stream(spark, stored_topic(base_dir), _t(spark, base_dir, "locations"))
    return spark.read.parquet(SJ.run_to_table(stream, scratch_path(spark, "stream_enrich")))


def stream_current_conditions_upsert(spark, base_dir):
    root = scratch_path(spark, "current_conditions")
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    run_queries([SJ.start_current_conditions(spark, stored_topic(base_dir), table, ckpt)])
    return SJ.read_current_conditions(spark, table)


# --- repairs and reports across topic, archive and responses ---------------------

def restore_missing_batches(spark, base_dir):
    """Put the records of committed batches without archive files back from the topic."""
    return PR.restore_missing_batches(*(_t(spark, base_dir, n) for n in ("messages", "stream_commits", "archive_files")),
                                      scratch_path(spark, "restored"))


def republish_lost_observations(spark, base_dir):
    """Publish accepted observations that never reached the topic."""
    topic = os.path.join(scratch_path(spark, "republished"), "topic")
    return PR.republish_lost_observations(_t(spark, base_dir, "responses"), _t(spark, base_dir, "messages"),
                                          lambda messages: publish_file_topic(messages, topic))


def topic_archive_audit(spark, base_dir):
    return RC.topic_archive_audit(*(_t(spark, base_dir, n) for n in ("messages", "stream_commits", "archive_files", "archive_lines")))


def repair_mistyped_messages(spark, base_dir):
    return RP.repaired_messages(_t(spark, base_dir, "messages"))


def twice_daily_conditions(spark, base_dir):
    return RE.conditions_at_runs(_keyed(spark, base_dir))


def stale_feed_alerts(spark, base_dir):
    return RE.stale_feeds(_keyed(spark, base_dir), _t(spark, base_dir, "locations"))


def hourly_weathercode_shares(spark, base_dir):
    return RE.weathercode_shares_hourly(_dedup(spark, base_dir))


def forecast_errors_by_lead(spark, base_dir):
    return FC.forecast_errors_by_lead(FC.forecasts(FC.hourly_values(_t(spark, base_dir, "responses"))), _dedup(spark, base_dir))


def backfill_missed_hours(spark, base_dir):
    return FC.missed_hours(FC.hourly_values(_t(spark, base_dir, "responses")), _stored(_hourly(spark, base_dir)))


def correct_forecasts(spark, base_dir):
    """Forecasts of the last weeks, corrected by the errors that earlier ones had."""
    issued = _stored(FC.forecasts(FC.hourly_values(_t(spark, base_dir, "responses"))))
    return FC.corrected_forecasts(issued, _stored(_dedup(spark, base_dir)))


def restated_daily_temperatures(spark, base_dir):
    return RS.restated_daily_temperatures(RS.arrivals(_t(spark, base_dir, "messages")))


def observations_in_utc(spark, base_dir):
    return CL.observations_in_utc(_dedup(spark, base_dir), _t(spark, base_dir, "locations"), _t(spark, base_dir, "responses"))


def delivery_losses_daily(spark, base_dir):
    return RC.delivery_losses_daily(*(_t(spark, base_dir, n) for n in ("responses", "messages", "stream_commits", "archive_files")))


def wind_rose(spark, base_dir):
    return W.wind_rose(W.wind_readings(_t(spark, base_dir, "responses")))
