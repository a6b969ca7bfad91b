"""Build the models and run their data tests."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.analytics.distributions import daily_quantiles
from plumeline.models import marts
from plumeline.models.dimensions import location_dimension, pollutant_dimension
from plumeline.models.facts import measurement_facts
from plumeline.models.staging import stage
from plumeline.models.star import StoredStar
from plumeline.operators.concurrent import attempt_all, run_all
from plumeline.operators.sizing import tune_for_input
from plumeline.plans.layout import (
    FACT_MODELS,
    model_table,
    needs_repartition,
    store_facts,
)
from plumeline.quality.model_checks import MODEL_TESTS, row_counts
from plumeline.sources.warehouse import Warehouse

STAR_MODELS = ("stg_measurements", "dim_location", "dim_pollutant", "fct_measurements")
MARTS = ("agg_city_daily", "city_ranking", "moving_average", "temperature_pm25_pairs")
DEFAULT_MODELS = (*STAR_MODELS, *MARTS)
TESTED_MODELS = (*STAR_MODELS, "agg_city_daily")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """A materialized model. ``compute`` is called with the upstream models named in ``inputs``."""

    compute: Callable[..., DataFrame]
    inputs: Sequence[str] = ()


class BuildError(RuntimeError):
    """Raised when models fail. They and their dependents keep their last successful build."""

    def __init__(self, failed: Mapping[str, BaseException], skipped: Sequence[str]):
        super().__init__(
            f"failed: {', '.join(failed)}; skipped: {', '.join(skipped) or 'none'}"
        )
        self.failed = dict(failed)
        self.skipped = list(skipped)


def get_model_layers(raw: DataFrame, as_of: date | None) -> list[dict[str, Model]]:
    """Return all models by name, grouped into layers that depend only on earlier layers."""
    staging_inputs = ["stg_measurements"]
    daily_inputs = ["agg_city_daily"]
    star_inputs = [*staging_inputs, "dim_location", "dim_pollutant"]
    strict_facts = partial(measurement_facts, strict=True)
    return [
        {"stg_measurements": Model(partial(stage, raw))},
        {
            "dim_location": Model(location_dimension, staging_inputs),
            "dim_pollutant": Model(pollutant_dimension, staging_inputs),
        },
        {
            "fct_measurements": Model(measurement_facts, star_inputs),
            "fct_measurements_strict": Model(strict_facts, star_inputs),
            "agg_city_daily": Model(marts.city_daily, star_inputs),
            "temperature_pm25_pairs": Model(
                marts.hourly_pairs, [*staging_inputs, "dim_location"]
            ),
            "daily_percentiles": Model(
                daily_quantiles, [*staging_inputs, "dim_location"]
            ),
        },
        {
            "city_ranking": Model(
                partial(marts.rank_cities, as_of=as_of), daily_inputs
            ),
            "moving_average": Model(marts.moving_averages, daily_inputs),
            "exposure_risk_score": Model(marts.risk_scores, daily_inputs),
        },
    ]


def build_models(
    raw: DataFrame,
    warehouse: Warehouse,
    as_of: date | None = None,
    select: Sequence[str] = DEFAULT_MODELS,
) -> DataFrame:
    """Rebuild the selected models and their dependencies; return ``row_count`` per selected model.

    Only staging reads the raw table, so all models reflect the same input. If a model fails,
    only its dependents are skipped; ``BuildError`` then reports the failed and skipped models.
    """
    failed, skipped, read_model = {}, [], cache(warehouse.read)
    for layer in _select_required_models(get_model_layers(raw, as_of), select):
        blocked = {*failed, *skipped}
        skipped += [
            name for name, model in layer.items() if blocked.intersection(model.inputs)
        ]
        jobs = {
            name: partial(
                _store_model, warehouse, name, model, [*map(read_model, model.inputs)]
            )
            for name, model in layer.items()
            if name not in skipped
        }
        with tune_for_input(raw):
            failed |= attempt_all(warehouse.spark, jobs)
    for name, error in failed.items():
        logger.error("could not build %s", name, exc_info=error)
    if failed:
        raise BuildError(failed, skipped) from next(iter(failed.values()))
    return row_counts({name: read_model(name) for name in select}, "model", "row_count")


def check_models(warehouse: Warehouse) -> DataFrame:
    """Run every data test on the stored models, and return its ``failures`` and ``passed``.

    The failing rows of each test are written to ``test_failures/<test>``.
    """
    star = StoredStar(warehouse)
    tables = {name: warehouse.table(f"test_failures/{name}") for name in MODEL_TESTS}

    def run_test(name: str) -> None:
        tables[name].overwrite(MODEL_TESTS[name](star))

    with tune_for_input(star.staged):
        run_all(warehouse.spark, *(partial(run_test, name) for name in MODEL_TESTS))
    failing_rows = {name: table.read() for name, table in tables.items()}
    counts = row_counts(failing_rows, "test_name", "failures")
    return counts.withColumn("passed", F.col("failures") == 0)


def _select_required_models(
    layers: list[dict[str, Model]], select: Iterable[str]
) -> list[dict[str, Model]]:
    required = set(select)
    if unknown := required.difference(*layers):
        raise ValueError(f"unknown models: {', '.join(sorted(unknown))}")
    for layer in reversed(layers):
        required.update(
            *(model.inputs for name, model in layer.items() if name in required)
        )
    return [
        {name: model for name, model in layer.items() if name in required}
        for layer in layers
    ]


def _store_model(
    warehouse: Warehouse, name: str, model: Model, inputs: list[DataFrame]
) -> None:
    """Compute and write a model, recording the staging version it was built from."""
    source = (
        None
        if name == "stg_measurements"
        else warehouse.table("stg_measurements").progress()
    )
    if name in FACT_MODELS:
        store_facts(warehouse, name, source, model.compute, *inputs)
    else:
        df = model.compute(*inputs)
        model_table(warehouse, name).overwrite(df, source, needs_repartition(name, df))
    logger.info("built %s", name)
