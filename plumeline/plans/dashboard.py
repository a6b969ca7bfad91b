"""Publish the marts as catalog tables for dashboards and other SQL clients."""

from datetime import date

from pyspark.sql import DataFrame

from plumeline.functions.text import literal
from plumeline.models.marts import DAILY_KEY
from plumeline.operators.keyed import join_null_safe
from plumeline.operators.sizing import tune_for_input
from plumeline.plans.build import build_models
from plumeline.sources.files import create_scratch_folder
from plumeline.sources.warehouse import Table, Warehouse

PUBLISHED_MARTS = (
    "agg_city_daily",
    "exposure_risk_score",
    "city_ranking",
    "moving_average",
    "temperature_pm25_pairs",
)


def publish_marts(
    raw: DataFrame, target: Warehouse, database: str, as_of: date | None = None
) -> None:
    """Overwrite the five marts in ``target``, and register each as ``<database>.<mart>``.

    The daily mart also gets each day's median and 95th percentile. All marts are built in scratch
    space before any is overwritten, so a failed build leaves the published tables unchanged.
    """
    spark = target.spark
    scratch = create_scratch_folder(spark, "marts")
    try:
        scratch_warehouse = Warehouse(spark, scratch.path)
        build_models(
            raw, scratch_warehouse, as_of, [*PUBLISHED_MARTS, "daily_percentiles"]
        )
        marts = {name: scratch_warehouse.read(name) for name in PUBLISHED_MARTS}
        daily = _with_percentiles(
            marts["agg_city_daily"], scratch_warehouse.read("daily_percentiles")
        )
        location = literal(target.path)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_identifier(database)} LOCATION {location}"
        )
        for name, df in (marts | {"agg_city_daily": daily}).items():
            with tune_for_input(raw):
                target.table(name).overwrite(df)
            _register_table(target.table(name), f"{database}.{name}")
    finally:
        scratch.remove()


def _with_percentiles(daily: DataFrame, percentiles: DataFrame) -> DataFrame:
    insert_at = daily.columns.index("stddev_value") + 1
    columns = [
        *daily.columns[:insert_at],
        "median_value",
        "p95_value",
        *daily.columns[insert_at:],
    ]
    # Use a sort-merge join: both sides grow with the input and are far larger in memory than on disk.
    return join_null_safe(daily, percentiles.hint("merge"), DAILY_KEY, "left").select(
        *columns
    )


def _register_table(table: Table, name: str) -> None:
    catalog = table.spark.catalog
    if not catalog.tableExists(name):
        catalog.createTable(name, table.path, "parquet", table.read().schema)
    elif catalog.getTable(name).tableType == "EXTERNAL":
        table.spark.sql(
            f"ALTER TABLE {_identifier(name)} SET LOCATION {literal(table.path)}"
        )
    else:
        raise ValueError(
            f"{name} is taken by a table that was not published from a warehouse"
        )
    catalog.refreshTable(name)


def _identifier(name: str) -> str:
    return f"IDENTIFIER({literal(name)})"
