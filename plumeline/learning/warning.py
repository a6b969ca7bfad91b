"""Prediction of whether a city's next-day PM2.5 is unhealthy, at least for sensitive groups.

A single logistic regression is shared by all cities. Its features are the current day's mean, the
means over its final hours, and the city's recent and long-term levels.
"""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.catalog import CITY
from plumeline.functions.health import risk_score
from plumeline.functions.numeric import log_concentration
from plumeline.learning.linear import LinearModel
from plumeline.models.dimensions import aggregate_by_city
from plumeline.operators.keyed import first_per_key
from plumeline.operators.lineage import materialize
from plumeline.operators.sequences import calendar_window, cumulative_window
from plumeline.sources.warehouse import Warehouse

UNHEALTHY_SCORE = 3
MODEL_TABLE = "unhealthy_day_model"
ERRORS_TABLE = "unhealthy_day_errors"

# UTC start hour of each intraday window whose mean is used as a feature.
_WINDOW_START_HOURS = {"whole_day": 0, "last_12h": 12, "last_6h": 18, "last_3h": 21}
_FEATURES = (*_WINDOW_START_HOURS, "last_3d", "usual")

logger = logging.getLogger(__name__)


def build_daily_features(pm25: DataFrame, locations: DataFrame) -> DataFrame:
    """Build features per city and day, paired with the next day's ``measured_date`` and label."""
    aggregates = {}
    for window_name, start_hour in _WINDOW_START_HOURS.items():
        aggregates[window_name] = F.expr(
            f"sum(value) FILTER (WHERE measured_hour >= {start_hour})"
        )
        aggregates[f"n_{window_name}"] = F.expr(
            f"count_if(measured_hour >= {start_hour})"
        )
    daily_mean = "whole_day / n_whole_day"
    log_means = {
        window_name: log_concentration(
            F.expr(
                f"coalesce(try_divide({window_name}, n_{window_name}), {daily_mean})"
            )
        )
        for window_name in _WINDOW_START_HOURS
    }
    history_window = cumulative_window(
        Window.partitionBy(*CITY).orderBy(F.unix_date("measured_date"))
    )
    return (
        aggregate_by_city(pm25, locations, ["measured_date"], **aggregates)
        .withColumns(
            {"unhealthy_before": risk_score(daily_mean) >= UNHEALTHY_SCORE, **log_means}
        )
        .select(
            *CITY,
            F.date_add("measured_date", 1).alias("measured_date"),
            F.max("unhealthy_before")
            .over(calendar_window(CITY, "measured_date", 1, 1))
            .alias("unhealthy"),
            "unhealthy_before",
            *_WINDOW_START_HOURS,
            F.avg("whole_day")
            .over(calendar_window(CITY, "measured_date", -2))
            .alias("last_3d"),
            F.avg("whole_day").over(history_window).alias("usual"),
        )
    )


def train_and_test(
    features: DataFrame, warehouse: Warehouse, test_from: date
) -> DataFrame:
    """Train on ``build_daily_features`` rows before ``test_from`` and return test predictions.

    Stores the model and its test error, along with the errors of two baselines: the training
    period's base rate, and persistence (predicting that tomorrow matches today).
    """
    features = materialize(features)
    examples = features.filter(F.isnotnull("unhealthy"))
    target_date = F.col("measured_date")
    estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
    training = examples.filter(target_date < test_from)
    model = LinearModel.fit(estimator, training, _FEATURES, F.col("unhealthy"))
    model.save(warehouse.table(MODEL_TABLE))

    output_columns = (*CITY, "measured_date", "unhealthy", "unhealthy_before")
    predictions = examples.filter(target_date >= test_from).select(
        *output_columns, _predict_probability(model)
    )
    base_rate = (
        features.filter(target_date <= test_from)
        .agg(F.expr("avg(int(unhealthy_before))"))
        .first()[0]
    )
    errors = warehouse.store(ERRORS_TABLE, compute_brier_scores(predictions, base_rate))
    logger.info("unhealthy day warning: %s", errors.first().asDict())
    return predictions


def predict_next_day(features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Use the stored model to predict the probability for the day after each city's latest day."""
    model = LinearModel.load(warehouse.table(MODEL_TABLE))
    latest = first_per_key(features, CITY, [F.desc("measured_date")])
    return latest.select(
        *CITY, "measured_date", "unhealthy_before", _predict_probability(model)
    )


def compute_brier_scores(predictions: DataFrame, base_rate: float | None) -> DataFrame:
    """Compute Brier scores for the model and for the base-rate and persistence baselines."""
    estimates = {
        "model_error": F.col("probability"),
        "share_error": F.lit(base_rate),
        "persistence_error": F.col("unhealthy_before"),
    }
    label = F.col("unhealthy").cast("double")
    errors = (
        F.avg((p.cast("double") - label) ** 2).alias(name)
        for name, p in estimates.items()
    )
    return predictions.agg(F.count("*").alias("days"), *errors)


def _predict_probability(model: LinearModel) -> Column:
    return (1 / (1 + F.exp(-model.score()))).alias("probability")
