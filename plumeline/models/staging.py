"""Staging model that cleans and deduplicates raw deliveries into readings.

Polls overlap, so the raw table holds each reading many times, sometimes with a revised value.
Staging drops invalid deliveries, normalizes the text in the key, and keeps the latest delivery.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.catalog import MICROGRAMS, PARAMETER_NAMES
from plumeline.functions.clock import utc_date, utc_hour, format_utc_timestamp
from plumeline.functions.numeric import is_finite
from plumeline.functions.text import normalize_text, is_in
from plumeline.models.sensor_days import deduplicate_and_pack, unpack_deliveries
from plumeline.operators.keyed import first_per_key
from plumeline.operators.sizing import is_bulk

READING_KEY = ("sensor_id", "measured_at", "parameter")
SERIES_KEY = ("sensor_id", "parameter")

# Delivery columns other than the key, timestamps and value, in tie-breaking order.
DETAIL_COLUMNS = (
    "location_id",
    "city",
    "country_code",
    "location_name",
    "latitude",
    "longitude",
    "unit",
)

STAGED_COLUMNS = (
    "ingested_at",
    "measured_at",
    "measured_date",
    "measured_hour",
    "city",
    "country_code",
    "location_id",
    "location_name",
    "latitude",
    "longitude",
    "sensor_id",
    "parameter",
    "value",
    "unit",
    "measurement_id",
)

_COMMON_UNITS = (MICROGRAMS, "c", "%", "ppm", "ppb")


def stage(raw: DataFrame) -> DataFrame:
    """Build the staging model: one row per reading, with UTC date and hour and a surrogate key."""
    return to_staging_schema(deduplicate_deliveries(valid_deliveries(raw)))


def normalize_parameter() -> Column:
    return normalize_text("parameter", PARAMETER_NAMES)


def rejection_reason() -> Column:
    """Return the reason staging rejects a raw row, or null if the row is valid."""
    value = F.col("value")
    return (
        F.when(value.isNull(), "null_value")
        .when(~is_finite(value), "not_finite")
        .when(value < 0, "negative_value")
        .when(F.isnull("measured_at"), "no_time")
        .when(F.isnull("sensor_id"), "no_sensor")
    )


def valid_deliveries(raw: DataFrame) -> DataFrame:
    """Return the rows without a ``rejection_reason``, with parameter and unit normalized.

    Negative values are error codes for most parameters, so sub-zero temperatures are dropped too.
    The filter uses plain comparisons to allow predicate pushdown to the Parquet scan.
    """
    valid = raw.filter(
        "value >= 0 AND value < double('inf') AND measured_at IS NOT NULL AND sensor_id IS NOT NULL"
    )
    return valid.withColumns(
        {
            "parameter": normalize_parameter(),
            "unit": normalize_text("unit", _COMMON_UNITS),
        }
    )


def filter_by_parameters(df: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Filter to the given parameters, or to all non-null parameters if none are given."""
    return df.filter(
        is_in("parameter", parameters) if parameters else F.isnotnull("parameter")
    )


def prepare_deliveries(
    raw: DataFrame, details: Sequence[str] = (), parameters: Sequence[str] = ()
) -> DataFrame:
    """Filter valid deliveries by parameter (any non-null one by default) and prune columns.

    Keeps the requested detail columns and those that precede them in tie-breaking order. The rest
    cannot affect the requested columns after deduplication, so they need not be read or shuffled.
    """
    required_cols = DETAIL_COLUMNS[
        : max((DETAIL_COLUMNS.index(name) + 1 for name in details), default=0)
    ]
    filtered = filter_by_parameters(valid_deliveries(raw), parameters)
    return filtered.selectExpr(*READING_KEY, "ingested_at", "value", *required_cols)


def staging_key() -> list[Column]:
    """Return the deduplication key. All deliveries with a null parameter share one key.

    The first column combines the sensor id and timestamp, because Spark sorts fastest when the
    leading column determines the order. A sensor's rows stay adjacent, halving the shuffle size.
    """
    parts = (
        "shiftleft(sensor_id, 44) ^ unix_micros(measured_at)",
        "sensor_id",
        "parameter",
    )
    return [F.expr(f"if(parameter IS NULL, NULL, {part})") for part in parts]


def deduplication_order(columns: Sequence[str]) -> list[Column]:
    """Return the sort order for deduplication. It covers every column to be deterministic."""
    tie_breakers = [name for name in (*READING_KEY, *DETAIL_COLUMNS) if name in columns]
    return [
        F.desc_nulls_last("ingested_at"),
        F.desc("value"),
        *map(F.asc_nulls_last, tie_breakers),
    ]


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each reading. Results can be unioned and deduplicated again.

    Small inputs use a plain sort. Bulk inputs are shuffled as packs and come out clustered by date.
    """
    if is_bulk(deliveries):
        return unpack_deliveries(get_latest_packed_deliveries(deliveries)).select(
            *deliveries.columns
        )
    return first_per_key(
        deliveries, staging_key(), deduplication_order(deliveries.columns)
    )


def get_latest_packed_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest deliveries packed by sensor and day. Extra columns break remaining ties."""
    detail_cols = [name for name in DETAIL_COLUMNS if name in deliveries.columns]
    extra_cols = deliveries.drop(
        *READING_KEY, "ingested_at", "value", *detail_cols
    ).columns
    return deduplicate_and_pack(deliveries, [*detail_cols, *extra_cols])


def with_date_and_hour(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {
            "measured_date": utc_date("measured_at"),
            "measured_hour": utc_hour("measured_at"),
        }
    )


def measurement_id() -> Column:
    """Return the MD5 hash of ``sensor_id|time|parameter``, or null if the parameter is null."""
    prefix = F.expr("string(sensor_id) || '|'")
    suffix = F.expr("'|' || parameter")
    return F.md5(F.concat(prefix, format_utc_timestamp("measured_at"), suffix))


def to_staging_schema(readings: DataFrame) -> DataFrame:
    """Add the derived columns. Doing so last keeps them out of the shuffle."""
    staged = with_date_and_hour(readings).withColumn("measurement_id", measurement_id())
    return staged.selectExpr(*STAGED_COLUMNS)
