"""Materialized models and the jobs that build, test and refresh them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.catalog import CORRECTIONS_TOPIC, PM25, READINGS_TOPIC
from plumeline.functions.clock import midnight
from plumeline.ingest.messages import decode_messages, loadable_rows
from plumeline.models import marts
from plumeline.models.staging import stage
from plumeline.models.star import DerivedStar
from plumeline.plans.build import TESTED_MODELS, build_models, check_models
from plumeline.plans.dashboard import publish_marts
from plumeline.plans.layout import store_model
from plumeline.plans.merge import StagingTable, merge_increment
from plumeline.plans.refresh import refresh_in_loads
from plumeline.plans.restate import restate_risk
from plumeline.sources.inputs import Inputs
from plumeline.sources.topics import FolderLog
from plumeline.sources.warehouse import Warehouse

# Ingestion dates that split the daily mart backfill into incremental loads.
LOAD_CUTOFFS = (date(2025, 2, 22), date(2025, 2, 28))


def stg_measurements(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage valid, normalized readings with surrogate keys, deduplicated to the latest delivery."""
    staged = stage(_raw(spark, folder))
    return store_model(Warehouse(spark, output), "stg_measurements", staged)


def dim_location(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the location dimension: one row per station, with its city, country and coordinates."""
    return store_model(
        Warehouse(spark, output), "dim_location", _derive_star(spark, folder).locations
    )


def dim_pollutant(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the pollutant dimension.

    Each observed parameter and unit has a row with its display name, category and health threshold.
    """
    return store_model(
        Warehouse(spark, output),
        "dim_pollutant",
        _derive_star(spark, folder).pollutants,
    )


def fct_measurements(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the fact table of readings joined to their station and threshold.

    The join fans out: a reading appears once for each unit of its parameter.
    """
    return _build_and_read_model(
        "fct_measurements", _raw(spark, folder), Warehouse(spark, output)
    )


def fct_measurements_strict(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the fact table with exactly one row per reading."""
    return _build_and_read_model(
        "fct_measurements_strict", _raw(spark, folder), Warehouse(spark, output)
    )


def agg_city_daily(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily statistics, exceedances and PM2.5 health risk per city and pollutant."""
    return store_model(
        Warehouse(spark, output), "agg_city_daily", _derive_star(spark, folder).daily()
    )


def exposure_risk_score(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Assign a health risk score (1 to 6) and label to each city's daily mean PM2.5."""
    scores = marts.risk_scores(_derive_star(spark, folder).daily(PM25))
    return store_model(Warehouse(spark, output), "exposure_risk_score", scores)


def city_ranking(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rank cities by mean daily PM2.5 over the last 30 days."""
    ranking = marts.rank_cities(_derive_star(spark, folder).daily(PM25), as_of)
    return store_model(Warehouse(spark, output), "city_ranking", ranking)


def moving_average(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute PM2.5 moving averages over the last 7 and 3 days with data, and the daily trend."""
    averages = marts.moving_averages(_derive_star(spark, folder).daily(PM25))
    return store_model(Warehouse(spark, output), "moving_average", averages)


def temperature_pm25_pairs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Pair hourly mean temperature with hourly mean PM2.5 for each city."""
    star = _derive_star(spark, folder)
    pairs = marts.hourly_pairs(
        star.packed_readings("temperature", PM25), star.locations
    )
    return store_model(Warehouse(spark, output), "temperature_pm25_pairs", pairs)


def build_all_models(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild staging, both dimensions, the facts and the four marts, and return row counts."""
    return build_models(_raw(spark, folder), Warehouse(spark, output), as_of)


def model_data_tests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the models, then count and store the rows that fail each data test."""
    warehouse = Warehouse(spark, output)
    build_models(_raw(spark, folder), warehouse, select=TESTED_MODELS)
    return check_models(warehouse)


def incremental_staging_merge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    topic: str = READINGS_TOPIC,
) -> DataFrame:
    """Merge a topic's readings into the materialized staging table, and report the changes."""
    warehouse = Warehouse(spark, output)
    if not warehouse.table("stg_measurements").exists():
        build_models(_raw(spark, folder), warehouse, select=["stg_measurements"])
    increment = loadable_rows(decode_messages(FolderLog(spark, folder).read([topic])))
    return merge_increment(StagingTable(warehouse), increment)


def incremental_daily_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Refresh the daily mart in incremental loads, rewriting only the dates that change."""
    return refresh_in_loads(_raw(spark, folder), Warehouse(spark, output), cutoffs)


def publish_dashboard_marts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date | None = None,
    database: str = "dashboard",
    cutoffs: Sequence[date] = (),
) -> DataFrame:
    """Publish the marts as catalog tables, and return the daily mart from the catalog.

    For each date in ``cutoffs``, first publish a snapshot that excludes rows ingested on or after
    that date.
    """
    raw = _raw(spark, folder)
    warehouse = Warehouse(spark, output)
    ingested_at = F.col("ingested_at")
    for cutoff in sorted(cutoffs):
        raw_snapshot = raw.filter(
            ingested_at.isNull() | (ingested_at < midnight(cutoff))
        )
        publish_marts(raw_snapshot, warehouse, database, as_of)
    publish_marts(raw, warehouse, database, as_of)
    return spark.table(f"{database}.agg_city_daily")


def corrections_to_risk_scores(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    topic: str = CORRECTIONS_TOPIC,
) -> DataFrame:
    """Apply a corrections topic to the readings, and restate each city's daily PM2.5 risk."""
    messages = FolderLog(spark, folder).read([topic])
    return restate_risk(_raw(spark, folder), messages, Warehouse(spark, output))


def _build_and_read_model(
    model_name: str, raw: DataFrame, warehouse: Warehouse
) -> DataFrame:
    build_models(raw, warehouse, select=[model_name])
    return warehouse.read(model_name)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).read("raw_measurements")


def _derive_star(spark: SparkSession, folder: str) -> DerivedStar:
    return DerivedStar(_raw(spark, folder))
