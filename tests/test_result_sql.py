"""Each query against the DuckDB SQL stating its result, over the stored tables (sf0.01)."""

import duckdb
import pytest

from isobar.operators import archive as archive_ops
from isobar.operators import clocks as clock_ops
from isobar.operators import locations as location_ops
from isobar.operators import messages as message_ops
from isobar.operators import observations as observation_ops
from isobar.operators import forecasts as forecast_ops
from isobar.operators import recovery as recovery_ops
from isobar.operators import repairs as repair_ops
from isobar.operators import reports as report_ops
from isobar.operators import responses as response_ops
from isobar.operators import restatements as restatement_ops
from isobar.operators import series as series_ops
from isobar.operators import wind as wind_ops
from isobar.plans import queries as q
from isobar.plans import tables as table_plans
from isobar.sources.tables import TABLES
from isobar.streaming import archive as archive_stream
from isobar.streaming import observations as observation_streams
from tests.helpers import multiset

CASES = [
    (q.archive_observations, archive_stream.ARCHIVE_OBSERVATIONS_SQL),
    (q.archive_restart, archive_stream.ARCHIVE_RESTART_SQL),
    (q.refetch_failed_responses, response_ops.REFETCH_FAILED_RESPONSES_SQL),
    (q.quarantine_rejected_responses, response_ops.QUARANTINE_REJECTED_RESPONSES_SQL),
    (q.late_messages, message_ops.LATE_MESSAGES_SQL),
    (q.consumer_lag, archive_ops.CONSUMER_LAG_SQL),
    (q.batch_throughput, archive_ops.BATCH_THROUGHPUT_SQL),
    (q.checkpoint_manifest_reconcile, archive_ops.CHECKPOINT_MANIFEST_RECONCILE_SQL),
    (q.orphan_archive_files, archive_ops.ORPHAN_ARCHIVE_FILES_SQL),
    (q.key_heavy_hitters, message_ops.KEY_HEAVY_HITTERS_SQL),
    (q.dedup_observations, message_ops.DEDUP_OBSERVATIONS_SQL),
    (q.latest_observation_per_location, observation_ops.LATEST_OBSERVATION_PER_LOCATION_SQL),
    (q.hourly_temperature, observation_ops.HOURLY_TEMPERATURE_SQL),
    (q.daily_temperature_summary, observation_ops.DAILY_TEMPERATURE_SUMMARY_SQL),
    (q.day_night_spread, observation_ops.DAY_NIGHT_SPREAD_SQL),
    (q.weathercode_daily_mode, observation_ops.WEATHERCODE_DAILY_MODE_SQL),
    (q.weathercode_frequency, observation_ops.WEATHERCODE_FREQUENCY_SQL),
    (q.temperature_spikes, series_ops.TEMPERATURE_SPIKES_SQL),
    (q.stuck_readings, series_ops.STUCK_READINGS_SQL),
    (q.reporting_gaps, series_ops.REPORTING_GAPS_SQL),
    (q.reporting_sessions, series_ops.REPORTING_SESSIONS_SQL),
    (q.daily_coverage, observation_ops.DAILY_COVERAGE_SQL),
    (q.rolling_24h_mean, series_ops.ROLLING_24H_MEAN_SQL),
    (q.temperature_zscore_anomalies, observation_ops.TEMPERATURE_ZSCORE_ANOMALIES_SQL),
    (q.gap_fill_hourly, series_ops.GAP_FILL_HOURLY_SQL),
    (q.heat_wave_runs, series_ops.HEAT_WAVE_RUNS_SQL),
    (q.frost_days_monthly, observation_ops.FROST_DAYS_MONTHLY_SQL),
    (q.code_transition_counts, series_ops.CODE_TRANSITION_COUNTS_SQL),
    (q.precipitation_episodes, series_ops.PRECIPITATION_EPISODES_SQL),
    (q.observation_freshness, observation_ops.OBSERVATION_FRESHNESS_SQL),
    (q.location_last_seen, observation_ops.LOCATION_LAST_SEEN_SQL),
    (q.poll_redundancy, observation_ops.POLL_REDUNDANCY_SQL),
    (q.duplicate_publishes, message_ops.DUPLICATE_PUBLISHES_SQL),
    (q.grid_cell_daily_mean, location_ops.GRID_CELL_DAILY_MEAN_SQL),
    (q.neighbor_outliers, location_ops.NEIGHBOR_OUTLIERS_SQL),
    (q.nearby_location_components, location_ops.NEARBY_LOCATION_COMPONENTS_SQL),
    (q.top_hottest_places_daily, observation_ops.TOP_HOTTEST_PLACES_DAILY_SQL),
    (q.stream_enrich_locations, observation_streams.STREAM_ENRICH_LOCATIONS_SQL),
    (q.stream_current_conditions_upsert, observation_ops.LATEST_OBSERVATION_PER_LOCATION_SQL),
    (q.build_request_urls, location_ops.BUILD_REQUEST_URLS_SQL),
    (q.classify_responses, response_ops.CLASSIFY_RESPONSES_SQL),
    (q.validate_locations, location_ops.VALIDATE_LOCATIONS_SQL),
    (q.duplicate_locations, location_ops.DUPLICATE_LOCATIONS_SQL),
    (q.keyed_observations, message_ops.KEYED_OBSERVATIONS_SQL),
    (q.message_fault_report, message_ops.MESSAGE_FAULT_REPORT_SQL),
    (q.quarantine_bad_messages, message_ops.QUARANTINE_BAD_MESSAGES_SQL),
    (q.schema_drift_report, message_ops.SCHEMA_DRIFT_REPORT_SQL),
    (q.response_outcome_rollup, response_ops.RESPONSE_OUTCOME_ROLLUP_SQL),
    (q.location_error_rates, response_ops.LOCATION_ERROR_RATES_SQL),
    (q.top_failing_locations, response_ops.TOP_FAILING_LOCATIONS_SQL),
    (q.observations_table_by_day, table_plans.OBSERVATIONS_TABLE_BY_DAY_SQL),
    (q.upsert_ingested_observations, table_plans.UPSERT_INGESTED_OBSERVATIONS_SQL),
    (q.retry_effectiveness, response_ops.RETRY_EFFECTIVENESS_SQL),
    (q.poll_slot_coverage, response_ops.POLL_SLOT_COVERAGE_SQL),
    (q.publish_latency, message_ops.PUBLISH_LATENCY_SQL),
    (q.checkpoint_offset_audit, archive_ops.CHECKPOINT_OFFSET_AUDIT_SQL),
    (q.decode_value, message_ops.DECODE_VALUE_SQL),
    (q.parse_messages, message_ops.PARSE_MESSAGES_SQL),
    (q.flatten_payload, message_ops.PARSE_MESSAGES_SQL),
    (q.filter_status_ok, response_ops.FILTER_STATUS_OK_SQL),
    (q.filter_has_current, response_ops.FILTER_HAS_CURRENT_SQL),
    (q.project_observation, response_ops.PROJECT_OBSERVATION_SQL),
    (q.stamp_ingest_time, response_ops.STAMP_INGEST_TIME_SQL),
    (q.restore_missing_batches, recovery_ops.RESTORE_MISSING_BATCHES_SQL),
    (q.repair_mistyped_messages, repair_ops.REPAIR_MISTYPED_MESSAGES_SQL),
    (q.twice_daily_conditions, report_ops.TWICE_DAILY_CONDITIONS_SQL),
    (q.stale_feed_alerts, report_ops.STALE_FEED_ALERTS_SQL),
    (q.hourly_weathercode_shares, report_ops.HOURLY_WEATHERCODE_SHARES_SQL),
    (q.forecast_errors_by_lead, forecast_ops.FORECAST_ERRORS_BY_LEAD_SQL),
    (q.backfill_missed_hours, forecast_ops.BACKFILL_MISSED_HOURS_SQL),
    (q.restated_daily_temperatures, restatement_ops.RESTATED_DAILY_TEMPERATURES_SQL),
    (q.observations_in_utc, clock_ops.OBSERVATIONS_IN_UTC_SQL),
    (q.delivery_losses_daily, recovery_ops.DELIVERY_LOSSES_DAILY_SQL),
    (q.wind_rose, wind_ops.WIND_ROSE_SQL),
]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_result_sql(spark, sf001, duck, query, sql):
    df = query(spark, sf001)
    result = duck.execute(sql)
    assert df.columns == [d[0] for d in result.description]
    assert multiset(df.collect()) == multiset(result.fetchall())


def test_lost_observations_match_result_sql(spark, sf001, duck):
    from isobar.operators.messages import parse_observations
    rows = q.republish_lost_observations(spark, sf001)
    result = duck.execute(recovery_ops.REPUBLISH_LOST_OBSERVATIONS_SQL)
    names = [d[0] for d in result.description]
    assert multiset(rows.select(*names).collect()) == multiset(result.fetchall())
    fields = ["timestamp", "temperature", "weathercode", "is_day", "raw_time"]
    assert multiset(parse_observations(rows.select("value")).collect()) == multiset(rows.select(*fields).collect())
