"""Temperature and PM2.5 pairs that retain sub-zero readings, since pollution peaks in winter."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions.text import normalize_text
from plumeline.models.marts import hourly_pairs
from plumeline.models.staging import (
    deduplicate_deliveries,
    filter_by_parameters,
    valid_deliveries,
    with_date_and_hour,
)
from plumeline.operators.asof import asof_join
from plumeline.operators.lineage import materialize

ZERO_CELSIUS = 273.15

# Sensors use this value as an error sentinel, but it is also a valid temperature. Accept it if it
# is within PLAUSIBLE_DEGREES of the range between the sensor's previous and next readings.
ERROR_CODE = -1.0
PLAUSIBLE_DEGREES = 3.0
NEIGHBOUR_WINDOW = timedelta(hours=24)


def build_celsius_pairs(
    raw: DataFrame, pm25: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build hourly pairs, keeping sub-zero temperatures and converting Fahrenheit to Celsius."""
    readings = with_date_and_hour(_get_latest_kelvin_readings(raw)).unionByName(
        pm25, allowMissingColumns=True
    )
    pairs = hourly_pairs(readings, locations)
    return pairs.withColumn("temperature", F.col("temperature") - ZERO_CELSIUS)


def _get_latest_kelvin_readings(raw: DataFrame) -> DataFrame:
    """Return the latest plausible delivery of each Celsius or Fahrenheit reading, in kelvin.

    In kelvin, the staging filter on negative values drops the -999 sentinel but no valid readings.
    ``ERROR_CODE`` is validated before deduplication, so an error cannot overwrite a valid reading.
    """
    unit = normalize_text("unit", ["c", "f"])
    value = F.col("value")
    celsius = F.when(unit == "c", value).when(unit == "f", (value - 32) / 1.8)
    converted = raw.withColumns(
        {"value": celsius + ZERO_CELSIUS, "doubtful": value == ERROR_CODE}
    )
    deliveries = materialize(
        filter_by_parameters(valid_deliveries(converted), ["temperature"])
    )

    valid = deliveries.filter("NOT doubtful")
    suspect = deliveries.filter("doubtful")
    latest_valid = materialize(deduplicate_deliveries(valid))
    neighbours = {"before": 1, "after": -1}
    for name, direction in neighbours.items():
        join_time = F.timestamp_micros(direction * F.unix_micros("measured_at")).alias(
            "time"
        )
        reference = latest_valid.select("sensor_id", join_time, value.alias(name))
        keyed_suspect = suspect.withColumn("time", join_time)
        suspect = asof_join(
            keyed_suspect, reference, ["sensor_id"], "time", [name], NEIGHBOUR_WINDOW
        )
    low = F.least(*neighbours)
    high = F.greatest(*neighbours)
    plausible = suspect.filter(
        value.between(low - PLAUSIBLE_DEGREES, high + PLAUSIBLE_DEGREES)
    )
    return deduplicate_deliveries(
        latest_valid.unionByName(plausible.select(*latest_valid.columns))
    )
