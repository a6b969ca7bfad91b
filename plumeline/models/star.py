"""A common interface to the star schema, whether it is stored or derived on demand."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.catalog import PM25
from plumeline.models.dimensions import location_dimension, pollutant_dimension
from plumeline.models.facts import measurement_facts
from plumeline.models.marts import city_daily
from plumeline.models.sensor_days import unpack_deliveries
from plumeline.models.staging import (
    to_staging_schema,
    prepare_deliveries,
    deduplicate_deliveries,
    filter_by_parameters,
    get_latest_packed_deliveries,
    stage,
    valid_deliveries,
    with_date_and_hour,
)
from plumeline.operators.lineage import materialize
from plumeline.operators.sizing import is_bulk, tune_for_input
from plumeline.sources.inputs import Inputs
from plumeline.sources.warehouse import Warehouse


class Star(ABC):
    """Base class for the star schema models that reports read from."""

    staged: DataFrame
    locations: DataFrame
    pollutants: DataFrame
    facts: DataFrame

    def readings(self, *parameters: str) -> DataFrame:
        """Return staged readings for the given parameters, or for all non-null ones by default."""
        return filter_by_parameters(self.staged, parameters)

    def bare_readings(self, *parameters: str, details: Sequence[str] = ()) -> DataFrame:
        """Return ``readings`` for reports without dimensions: key, value, date, hour, details."""
        return self.readings(*parameters)

    def packed_readings(self, *parameters: str) -> DataFrame:
        """Return ``readings`` for hourly city totals, in packed form when available."""
        return self.readings(*parameters)

    @abstractmethod
    def daily(self, *parameters: str) -> DataFrame:
        """Return the daily mart, optionally filtered by parameter."""

    def city_days(self) -> DataFrame:
        """Return the PM2.5 rows of the daily mart with a non-null city."""
        return self.daily(PM25).filter(F.isnotnull("city"))


class StagedStar(Star):
    """Star schema derived lazily from staged readings."""

    def __init__(self, staged: DataFrame):
        self.staged = staged

    @cached_property
    def locations(self) -> DataFrame:
        return self._dimension(location_dimension)

    @cached_property
    def pollutants(self) -> DataFrame:
        return self._dimension(pollutant_dimension)

    @cached_property
    def facts(self) -> DataFrame:
        return measurement_facts(self.staged, self.locations, self.pollutants)

    def daily(self, *parameters: str) -> DataFrame:
        return city_daily(self.readings(*parameters), self.locations, self.pollutants)

    def _dimension(
        self, build_dimension: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return build_dimension(self.staged)


class DerivedStar(StagedStar):
    """Star schema derived lazily from the raw table.

    The readings and both dimensions reuse the same shuffle of the raw table, which Spark runs
    once per query. ``bare_readings`` uses a narrower shuffle of only the requested parameters.

    A bulk table is deduplicated and materialized as packs in scratch space on first use. The
    dimensions are then built from the packs' metadata columns, without scanning the readings.
    """

    def __init__(self, raw: DataFrame):
        self._raw = raw

    @cached_property
    def staged(self) -> DataFrame:
        return (
            to_staging_schema(unpack_deliveries(self._packs))
            if is_bulk(self._raw)
            else stage(self._raw)
        )

    @cached_property
    def _packs(self) -> DataFrame:
        with tune_for_input(self._raw):
            return materialize(
                get_latest_packed_deliveries(valid_deliveries(self._raw))
            )

    def _dimension(
        self, build_dimension: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if not is_bulk(self._raw):
            return build_dimension(self.staged)
        with tune_for_input(self._raw):
            return materialize(build_dimension(self._packs))

    def bare_readings(self, *parameters: str, details: Sequence[str] = ()) -> DataFrame:
        return with_date_and_hour(
            deduplicate_deliveries(prepare_deliveries(self._raw, details, parameters))
        )

    def packed_readings(self, *parameters: str) -> DataFrame:
        return filter_by_parameters(
            self._packs if is_bulk(self._raw) else self.staged, parameters
        )


class StoredStar(Star):
    """Star schema read from the warehouse tables written by the last build."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    @cached_property
    def staged(self) -> DataFrame:
        return self._warehouse.read("stg_measurements")

    @cached_property
    def locations(self) -> DataFrame:
        return self._warehouse.read("dim_location")

    @cached_property
    def pollutants(self) -> DataFrame:
        return self._warehouse.read("dim_pollutant")

    @cached_property
    def facts(self) -> DataFrame:
        return self._warehouse.read("fct_measurements")

    def daily(self, *parameters: str) -> DataFrame:
        return filter_by_parameters(self._warehouse.read("agg_city_daily"), parameters)


def open_star(spark: SparkSession, folder: str) -> Star:
    """Open the models stored in ``folder``, or derive them from its raw table if not built yet.

    If rows were merged into staging after the build, the other models are recomputed from staging.
    """
    warehouse = Warehouse(spark, folder)
    staging, *downstream = map(
        warehouse.table, ("stg_measurements", "dim_location", "agg_city_daily")
    )
    if not all(table.exists() for table in (staging, *downstream)):
        return DerivedStar(Inputs(spark, folder).read("raw_measurements"))
    if all(table.has_applied(staging.progress()) for table in downstream):
        return StoredStar(warehouse)
    return StagedStar(staging.read())
