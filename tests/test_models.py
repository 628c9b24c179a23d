"""Approximate reports and models: bounds, determinism and held-out accuracy."""

import math

from pyspark.sql import functions as F

from isobar.operators import models as ML
from isobar.operators import observations as O
from isobar.operators import responses as R
from isobar.operators.messages import dedup_observations, keyed_observations
from isobar.sources.tables import read_table


def _dedup(spark, d):
    return dedup_observations(keyed_observations(read_table(spark, d, "messages")))


def _rank_ok(values, value, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_nowcast_beats_persistence(spark, sf001):
    hourly = O.hourly_temperature(_dedup(spark, sf001))
    pred = ML.temperature_nowcast(hourly).cache()
    rows = pred.collect()
    assert rows and all(math.isfinite(r.prediction) for r in rows)
    prev = {(r.location_id, r.hour): r.mean_temp for r in hourly.collect()}
    from datetime import timedelta
    model = sum(abs(r.prediction - r.actual) for r in rows) / len(rows)
    persistence = sum(abs(prev[(r.location_id, r.hour - timedelta(hours=1))] - r.actual) for r in rows) / len(rows)
    assert model <= persistence


def test_quantiles_within_rank_bounds(spark, sf001):
    obs = _dedup(spark, sf001)
    got = {r.location_id: r for r in O.approx_temperature_quantiles(obs).collect()}
    values = {}
    for r in O.with_temperature(obs).select("location_id", "temperature").collect():
        values.setdefault(r.location_id, []).append(r.temperature)
    for loc, vs in values.items():
        assert got[loc].n == len(vs)
        for q, v in ((0.1, got[loc].p10), (0.5, got[loc].p50), (0.9, got[loc].p90)):
            assert _rank_ok(vs, v, q)


def test_latency_quantiles_within_rank_bounds(spark, sf001):
    responses = read_table(spark, sf001, "responses")
    got = {r.day: r for r in R.fetch_latency_quantiles(responses).collect()}
    rows = (responses.dropDuplicates(["response_id"])
            .select(F.to_date("scheduled_at").alias("day"),
                    (F.col("fetched_at") - F.unix_micros("scheduled_at") / 1e6).alias("d")).collect())
    by_day = {}
    for r in rows:
        by_day.setdefault(r.day, []).append(r.d)
    for day, vs in by_day.items():
        assert got[day].n == len(vs)
        for q, v in ((0.5, got[day].p50), (0.95, got[day].p95), (0.99, got[day].p99)):
            assert _rank_ok(vs, v, q)


def test_approx_distinct_within_five_percent(spark, sf001):
    messages = read_table(spark, sf001, "messages")
    got = {r.day: r.approx_places for r in O.approx_distinct_reporting_places(messages).collect()}
    keyed = keyed_observations(messages).where(F.col("location_id").isNotNull())
    exact = {r.day: r.n for r in keyed.groupBy(F.to_date("message_ts").alias("day"))
             .agg(F.count_distinct("location_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_sample_is_reproducible_and_sized(spark, sf001):
    obs = _dedup(spark, sf001)
    n = obs.count()
    a = {(r.location_id, r.obs_time) for r in O.observation_sample(obs, 0.01, 7).collect()}
    b = {(r.location_id, r.obs_time) for r in O.observation_sample(obs.repartition(3), 0.01, 7).collect()}
    assert a == b
    assert abs(len(a) - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99) + 1


def test_anomaly_scores_flag_injected_outlier(spark):
    from datetime import datetime, timedelta
    base = datetime(2026, 3, 1)
    rows = [(1, base + timedelta(days=d), 10.0 + (d % 3) * 0.5) for d in range(40)]
    rows.append((1, base + timedelta(days=41), 35.0))
    obs = spark.createDataFrame(rows, "location_id bigint, obs_time timestamp_ntz, temperature double")
    scored = {r.temperature: r.anomaly for r in ML.reading_anomaly_scores(obs).collect()}
    assert scored[35.0] is True and scored[10.0] is False


def test_new_readings_do_not_shape_their_own_norm(spark):
    from datetime import datetime, timedelta
    base = datetime(2026, 3, 1, 5)
    # 10 degrees for six days, then a fault that lasts longer than all good days; place 2 is new
    rows = [(1, base + timedelta(days=d), 10.0 if d < 6 else 30.0) for d in range(20)] + [(2, base + timedelta(days=19), 5.0)]
    obs = spark.createDataFrame(rows, "location_id bigint, obs_time timestamp_ntz, temperature double")
    scored = ML.reading_anomaly_scores(obs).collect()
    assert sorted((r.location_id, r.expected, r.n, r.anomaly) for r in scored if r.location_id == 1) == [(1, 10.0, 6, True)] * 14
    assert [(r.score, r.n, r.anomaly) for r in scored if r.location_id == 2] == [(None, 0, None)]
    assert ML.reading_anomaly_scores(obs.where("false")).count() == 0


def test_profile_clusters_cover_places(spark, sf001):
    obs = _dedup(spark, sf001)
    got = ML.location_profile_clusters(ML.location_profiles(obs), k=4).collect()
    assert len(got) == O.with_temperature(obs).select("location_id").distinct().count()
    assert {r.cluster for r in got} <= set(range(4))
