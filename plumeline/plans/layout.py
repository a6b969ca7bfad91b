"""Partitioning and write strategies for the warehouse models."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.models.dimensions import STATION_ATTRIBUTES
from plumeline.models.staging import measurement_id
from plumeline.operators.keyed import BROADCAST_BYTES, estimate_size_bytes
from plumeline.operators.sizing import is_bulk, tune_for_input
from plumeline.sources.warehouse import Batch, Table, Warehouse

FACT_MODELS = ("fct_measurements", "fct_measurements_strict")

# Models with one row per reading. They are large, so they are partitioned by date.
_READING_LEVEL_MODELS = ("stg_measurements", "corrected_readings", *FACT_MODELS)


def sensor_bucket(num_buckets: int) -> Column:
    """Hash sensors into buckets, so a batch with few sensors rewrites little of a live table."""
    return F.pmod(F.hash("sensor_id"), F.lit(num_buckets))


def model_table(warehouse: Warehouse, name: str) -> Table:
    if name not in _READING_LEVEL_MODELS:
        return warehouse.table(name)
    # Use a generated column: the hash does not compress and would double the size of each shuffle.
    return warehouse.table(
        name, "measured_date", generated={"measurement_id": measurement_id()}
    )


def needs_repartition(name: str, df: DataFrame) -> bool:
    """Return False for bulk staged or corrected readings, which are already clustered by date."""
    return name not in ("stg_measurements", "corrected_readings") or not is_bulk(df)


def store_model(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a model with ``df`` and read it back."""
    table = model_table(warehouse, name)
    with tune_for_input(df):
        table.overwrite(df, gather=needs_repartition(name, df))
    return table.read()


def store_facts(
    warehouse: Warehouse,
    name: str,
    source: Batch,
    build_facts: Callable[..., DataFrame],
    staged: DataFrame,
    locations: DataFrame,
    pollutants: DataFrame,
) -> None:
    """Overwrite a fact table by joining the stored staging table to its dimensions.

    If the joined dimension columns are small enough to broadcast, the facts keep the staging file
    layout and need no shuffle. With more stations, bulk readings are joined by day in one shuffle.
    Otherwise the readings are shuffled for the join and then repartitioned by date.
    """
    stations = locations.select("location_id", *STATION_ATTRIBUTES)
    broadcast_budget = BROADCAST_BYTES - estimate_size_bytes(pollutants)
    if estimate_size_bytes(stations) <= broadcast_budget:
        facts = build_facts(staged, F.broadcast(stations), F.broadcast(pollutants))
        warehouse.table(name, "measured_date").overwrite(facts, source, gather=False)
    elif broadcast_budget >= 0 and is_bulk(staged):
        facts = build_facts(staged, stations, F.broadcast(pollutants), by_day=True)
        model_table(warehouse, name).overwrite(facts, source, gather=False)
    else:
        model_table(warehouse, name).overwrite(
            build_facts(staged, stations, pollutants), source
        )
