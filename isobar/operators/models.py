"""Models over the observation series: next-hour nowcast, reading anomalies, place clusters.

Training is distributed Spark work: grouped statistics for the nowcast and
anomaly baselines, MLlib's k-means for clustering. Only model parameters (a
handful of numbers, never data) reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.fields import is_finite_number
from isobar.operators.observations import daily_temperature_summary, is_wet_code, with_temperature

NOWCAST_SPLIT = "2026-05-12 00:00:00"
SHRINK_GRID = (0.0, 0.25, 0.5, 0.75, 1.0)


def _with_previous_hour(hourly: DataFrame) -> DataFrame:
    """Hourly means joined with the same place's mean one hour earlier (when measured)."""
    prev = hourly.select("location_id", (F.col("hour") + F.expr("interval 1 hour")).alias("hour"),
                         F.col("mean_temp").alias("prev_temp"))
    return (hourly.select("location_id", "hour", "mean_temp")
            .join(prev, ["location_id", "hour"])
            .withColumn("hod", F.hour("hour")))


def _diurnal_deltas(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mean hour-over-hour change per (place, hour of day) and pooled per hour of day."""
    change = F.col("mean_temp") - F.col("prev_temp")
    local = pairs.groupBy("location_id", "hod").agg(F.avg(change).alias("d_loc"), F.count(F.lit(1)).alias("n_loc"))
    pooled = pairs.groupBy("hod").agg(F.avg(change).alias("d_all"))
    return local, pooled


def _predict(pairs: DataFrame, local: DataFrame, pooled: DataFrame, shrink: F.Column, prior: int = 5) -> DataFrame:
    d = F.coalesce(
        (F.col("d_loc") * F.col("n_loc") + F.coalesce(F.col("d_all"), F.lit(0.0)) * prior) / (F.col("n_loc") + prior),
        F.col("d_all"), F.lit(0.0))
    return (pairs.join(local, ["location_id", "hod"], "left").join(pooled, "hod", "left")
            .withColumn("prediction", F.col("prev_temp") + shrink * d))


def temperature_nowcast(hourly: DataFrame, split: str = NOWCAST_SPLIT, validation_days: int = 7) -> DataFrame:
    """Predict each place's next-hour mean temperature; rows for every test hour at or after ``split``.

    The model is persistence plus a learned diurnal change per place and hour of
    day (shrunk toward the pooled change of that hour). How much of the learned
    change to apply is chosen on the last ``validation_days`` before the split,
    where a shrink of 0 is plain persistence, so the chosen model never does worse
    than persistence on held-out training data. ``hourly`` is read several times, so it should be a stored table.
    """
    split_col = F.lit(split).cast("timestamp_ntz")
    val_start = F.timestamp_add("DAY", F.lit(-validation_days), split_col)
    pairs = _with_previous_hour(hourly)
    train = pairs.where(F.col("hour") < split_col)
    fit = train.where(F.col("hour") < val_start)
    val = train.where(F.col("hour") >= val_start)
    local, pooled = _diurnal_deltas(fit)
    scored = _predict(val, local, pooled, F.lit(1.0))
    errors = scored.agg(*[
        F.avg(F.abs(F.col("prev_temp") + F.lit(a) * (F.col("prediction") - F.col("prev_temp")) - F.col("mean_temp")))
        .alias(f"a{i}") for i, a in enumerate(SHRINK_GRID)]).first()
    maes = [(errors[f"a{i}"], a) for i, a in enumerate(SHRINK_GRID) if errors[f"a{i}"] is not None]
    shrink = min(maes)[1] if maes else 0.0
    local, pooled = _diurnal_deltas(train)
    test = pairs.where(F.col("hour") >= split_col)
    return (_predict(test, local, pooled, F.lit(shrink))
            .select("location_id", "hour", "prediction", F.col("mean_temp").alias("actual")))


def reading_anomaly_scores(obs: DataFrame, new_days: int = 14, threshold: float = 3.5, prior: float = 10.0,
                           accuracy: int = 10_000) -> DataFrame:
    """Score the observations of the last ``new_days`` dates against what was normal at that place and hour before.

    The model per (place, local hour of day) is the median temperature and the median
    absolute deviation (robust to the outliers it looks for), both from
    ``percentile_approx`` sketches over all earlier dates. A few readings say little about their
    spread (1.4826 * MAD), so it is drawn towards the mean one, which counts as ``prior`` readings,
    and widened by the median's own error. score = |t - median| / spread; a score above
    ``threshold`` flags an anomaly. Where nothing was measured before, score and
    anomaly are null and n is 0. ``obs`` is read several times, so it should be a stored table.
    """
    rows = with_temperature(obs).select("location_id", "obs_time", "temperature", F.hour("obs_time").alias("hod"))
    last = rows.agg(F.max(F.to_date("obs_time"))).first()[0]
    is_new = F.to_date("obs_time") > F.date_sub(F.lit(last).cast("date"), new_days)
    known, keys = rows.where(~is_new), ["location_id", "hod"]
    med = known.groupBy(*keys).agg(F.percentile_approx("temperature", 0.5, accuracy).alias("expected"), F.count("*").alias("n"))
    mad = (known.join(med, keys).groupBy(*keys)
           .agg(F.percentile_approx(F.abs(F.col("temperature") - F.col("expected")), 0.5, accuracy).alias("mad")))
    normal = med.join(mad, keys)
    usual = normal.agg(F.sum(F.col("mad") * F.col("n")) / F.sum("n")).first()[0] or 0.0
    drawn = (F.col("mad") * F.col("n") + usual * prior) / (F.col("n") + prior)
    spread = 1.4826 * drawn * F.sqrt(1 + math.pi / 2 / F.col("n"))
    score = F.abs(F.col("temperature") - F.col("expected")) / F.greatest(spread, F.lit(0.1))
    return (rows.where(is_new).join(normal, keys, "left")
            .select("location_id", "obs_time", "temperature", "expected", spread.alias("spread"),
                    F.when(F.col("expected").isNotNull(), score).alias("score"), F.coalesce("n", F.lit(0)).alias("n"))
            .withColumn("anomaly", F.col("score") > threshold))


PROFILE_FEATURES = ("mean_temp", "sd_temp", "mean_daily_range", "wet_share", "clear_share", "day_share")


def location_profiles(obs: DataFrame) -> DataFrame:
    """Per place: temperature level and spread, daily range and weather-code mix."""
    t = F.when(is_finite_number(F.col("temperature")), F.col("temperature"))
    coded = F.col("weathercode").isNotNull()
    base = obs.groupBy("location_id").agg(
        F.avg(t).alias("mean_temp"), F.stddev_pop(t).alias("sd_temp"),
        (F.count(F.when(coded & is_wet_code(F.col("weathercode")), 1)) / F.greatest(F.count(F.when(coded, 1)), F.lit(1)))
        .alias("wet_share"),
        (F.count(F.when(F.col("weathercode") == 0, 1)) / F.greatest(F.count(F.when(coded, 1)), F.lit(1)))
        .alias("clear_share"),
        F.avg(F.when(F.col("is_day").isin(0, 1), F.col("is_day"))).alias("day_share"))
    ranges = (daily_temperature_summary(obs).where(F.col("temp_n") > 0)
              .groupBy("location_id").agg(F.avg(F.col("max_temp") - F.col("min_temp")).alias("mean_daily_range")))
    return base.join(ranges, "location_id", "left").na.fill(0.0, list(PROFILE_FEATURES)).where(
        F.col("mean_temp").isNotNull())


def location_profile_clusters(profiles: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster places by their weather profiles (a stored table) with MLlib k-means on standardised features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    n = profiles.count()
    if n == 0:
        return profiles.select("location_id", F.lit(0).alias("cluster"), *PROFILE_FEATURES)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(profiles)
    return model.transform(profiles).select("location_id", F.col("cluster").cast("int"), *PROFILE_FEATURES)
