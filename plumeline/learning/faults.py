"""Anomaly scoring that ranks sensor-days for maintenance.

Three unitless features are computed for each day of each series:

* ``drift``: the deviation of the daily level from the series' long-term level. It is measured
  against peers (sensors for the same parameter in the same city), which cancels shared weather
  effects. Without peers, the raw deviation is scored against a wider spread that includes weather.
* ``stuck``: the share of readings equal to the previous reading.
* ``noise``: the log of the mean relative change between consecutive readings.

Days with few readings are supplemented from neighbouring days, so sensors that report once a day
are also scored. Baselines use medians, which are robust to faulty days: a feature's baseline comes
from the series itself, and its spread from all series with the same parameter and reporting
frequency. Scores are robust z-scores, which makes them comparable in a single ranking.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.catalog import CITY
from plumeline.functions.numeric import MAD_TO_SIGMA, round_half_up
from plumeline.models.dimensions import with_city
from plumeline.models.staging import SERIES_KEY
from plumeline.operators.keyed import join_null_safe
from plumeline.operators.lineage import materialize
from plumeline.operators.ranking import with_rank
from plumeline.operators.sizing import tune_for_input, repartition_if_bulk
from plumeline.sources.warehouse import Warehouse

MODEL_TABLE = "normal_sensor_behaviour"

# Lower bound on each feature's spread. It prevents small deviations in low-variance parameters
# from raising false alarms.
MIN_SPREADS = {"peer_drift": 0.05, "own_drift": 0.1, "stuck": 0.08, "noise": 0.15}

# Pairs of consecutive readings needed to score a day. Any shortfall is imputed from nearby days.
MIN_STEPS = 6

# Share of repeated readings at which a sensor counts as stuck, regardless of other sensors.
STUCK_SHARE = 0.5

# Degrees added to temperatures so that relative changes near zero are not inflated.
TEMPERATURE_OFFSET = 10

# Minimum score, in robust standard deviations, for a day to be flagged as faulty.
FAULT_SCORE_THRESHOLD = 5.0

_SERIES_TYPE_KEY = ("parameter", "is_sparse")


def compute_fault_scores(
    readings: DataFrame, locations: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Score and rank every sensor-day, and store the fitted baseline model.

    A feature that cannot be computed, such as for a series with a single reading, scores 0.
    """
    with tune_for_input(readings):
        sensor_days = materialize(
            _with_sensor_baselines(
                with_city(_extract_fault_features(readings), locations)
            )
        )
        sensor_days = materialize(_with_drift(sensor_days))
    baseline_model = warehouse.store(MODEL_TABLE, _fit_normal_behaviour(sensor_days))

    def standardize(deviation: Column, feature: str) -> Column:
        return deviation / F.col(f"{feature}_spread")

    def score_above_baseline(feature: str) -> Column:
        # Cap the baseline so that a sensor that has always been faulty is still detected.
        baseline = F.least(f"usual_{feature}", f"{feature}_limit")
        return standardize(F.greatest(F.col(feature) - baseline, F.lit(0.0)), feature)

    drift_scores = (
        standardize(F.abs(feature), feature) for feature in ("peer_drift", "own_drift")
    )
    raw_scores = {
        "drift": F.coalesce(*drift_scores, F.lit(0.0)),
        "stuck": score_above_baseline("stuck"),
        "noise": score_above_baseline("noise"),
    }
    scores = {
        f"{name}_score": round_half_up(score, 3) for name, score in raw_scores.items()
    }
    max_score = F.greatest(*scores)
    fault_type = F.coalesce(
        *(F.when(F.col(f"{name}_score") == max_score, name) for name in raw_scores)
    )
    scored = join_null_safe(sensor_days, baseline_model, _SERIES_TYPE_KEY).withColumns(
        scores
    )
    report = scored.select(
        *SERIES_KEY,
        "measured_date",
        "location_id",
        *CITY,
        "readings",
        F.isnotnull("peer_drift").alias("has_peers"),
        *scores,
        max_score.alias("fault_score"),
        F.when(max_score >= FAULT_SCORE_THRESHOLD, fault_type).alias("likely_fault"),
    )
    return with_rank(report, "fault_score", "fault_rank")


def _extract_fault_features(readings: DataFrame) -> DataFrame:
    def flag_repeat(value: Column, previous: Column) -> Column:
        return (value == previous).cast("int")

    def relative_change(value: Column, previous: Column) -> Column:
        change = F.abs(value - previous) / F.greatest(value, previous)
        return F.when(value == previous, 0.0).when(value != previous, change)

    day_key = (*SERIES_KEY, "measured_date")
    offset = F.when(F.col("parameter") == "temperature", TEMPERATURE_OFFSET).otherwise(
        0
    )
    value, previous = F.col("value"), F.col("before")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("measured_date")
    sensor_days = (
        repartition_if_bulk(readings, *day_key)
        .withColumn("value", value + offset)
        .withColumn(
            "before",
            F.lag(value).over(Window.partitionBy(*day_key).orderBy("measured_at")),
        )
        .groupBy(*day_key)
        .agg(
            F.min("location_id").alias("location_id"),
            F.count("*").alias("readings"),
            F.avg(F.ln(value)).alias("level"),
            F.min_by(value, "measured_at").alias("first"),
            F.max_by(value, "measured_at").alias("last"),
            F.count(previous).alias("steps"),
            F.zeroifnull(F.sum(flag_repeat(value, previous))).alias("repeats"),
            F.zeroifnull(F.sum(relative_change(value, previous))).alias("jumps"),
        )
        .withColumn("before", F.lag("last").over(series_window))
    )

    def rolling_sum(total_col: str, overnight: Column) -> Column:
        return F.sum(F.col(total_col) + F.zeroifnull(overnight)).over(
            series_window.rowsBetween(-3, 3)
        )

    def smoothed_mean(total_col: str, rolling_mean: Column) -> Column:
        missing_steps = F.greatest(MIN_STEPS - F.col("steps"), F.lit(0))
        return (F.col(total_col) + missing_steps * rolling_mean) / (
            F.col("steps") + missing_steps
        )

    rolling_steps = rolling_sum("steps", previous.isNotNull().cast("int"))
    first_value = F.col("first")
    # Use a minimum denominator: one or two repeats in a very short series are weak evidence.
    repeat_rate = rolling_sum(
        "repeats", flag_repeat(first_value, previous)
    ) / F.greatest(rolling_steps, F.lit(3))
    mean_change = F.try_divide(
        rolling_sum("jumps", relative_change(first_value, previous)), rolling_steps
    )
    return sensor_days.select(
        *day_key,
        "location_id",
        "readings",
        "level",
        smoothed_mean("repeats", repeat_rate).alias("stuck"),
        F.ln(smoothed_mean("jumps", mean_change) + 0.01).alias("noise"),
    )


def _with_sensor_baselines(sensor_days: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(*SERIES_KEY)
    # Exclude stuck days from drift estimation, since a stuck sensor does not track the weather.
    level = F.when(F.col("stuck") < STUCK_SHARE, F.col("level"))
    return sensor_days.withColumns(
        {
            "level": level - F.median(level).over(series_window),
            "usual_stuck": F.median("stuck").over(series_window),
            "usual_noise": F.median("noise").over(series_window),
            "is_sparse": F.median("readings").over(series_window) <= MIN_STEPS,
        }
    )


def _with_drift(sensor_days: DataFrame) -> DataFrame:
    peer_key = (*CITY, "parameter", "measured_date")
    peer_medians = (
        sensor_days.filter(F.isnotnull("city"))
        .groupBy(*peer_key)
        .agg(
            F.when(F.count("level") > 1, _approx_median(F.col("level"))).alias(
                "weather"
            )
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY)

    def rolling_median(col_name: str) -> Column:
        """Smooth out one-day outliers, such as night-only readings, so they don't count as drift."""
        five_day_window = series_window.orderBy("measured_date").rowsBetween(-2, 2)
        return F.when(
            F.isnotnull(col_name),
            F.percentile_approx(col_name, 0.5).over(five_day_window),
        )

    drift_columns = {
        "peer_drift": rolling_median("offset") - F.median("offset").over(series_window),
        "own_drift": rolling_median("level"),
    }
    return (
        join_null_safe(sensor_days, peer_medians, peer_key, "left")
        .withColumn("offset", F.col("level") - F.col("weather"))
        .withColumns(drift_columns)
        .drop("level", "weather", "offset")
    )


def _fit_normal_behaviour(sensor_days: DataFrame) -> DataFrame:
    """Estimate feature spreads and upper limits on sensor baselines for each series type."""
    deviations = {
        # Exclude zeros: a city's median sensor and a series' median day have no drift by construction.
        "peer_drift": F.nullif("peer_drift", F.lit(0.0)),
        "own_drift": F.nullif("own_drift", F.lit(0.0)),
        "stuck": F.col("stuck") - F.col("usual_stuck"),
        "noise": F.col("noise") - F.col("usual_noise"),
    }

    def upper_fence(baseline_col: str) -> Column:
        quartiles = F.percentile_approx(baseline_col, [0.25, 0.75])
        return quartiles[1] + 1.5 * (quartiles[1] - quartiles[0])

    def robust_stddev(name: str) -> Column:
        return F.greatest(
            MAD_TO_SIGMA * _approx_median(F.abs(deviations[name])),
            F.lit(MIN_SPREADS[name]),
        )

    return sensor_days.groupBy(*_SERIES_TYPE_KEY).agg(
        *(robust_stddev(name).alias(f"{name}_spread") for name in deviations),
        F.least(upper_fence("usual_stuck"), F.lit(STUCK_SHARE)).alias("stuck_limit"),
        upper_fence("usual_noise").alias("noise_limit"),
    )


def _approx_median(number: Column) -> Column:
    """Approximate a group's median with a bounded-size sketch, which is exact for small groups."""
    middle_values = F.percentile_approx(number, [0.4999, 0.5001])
    return (middle_values[0] + middle_values[1]) / 2
