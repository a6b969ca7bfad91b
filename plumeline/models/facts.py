"""Build the fact table: readings enriched with dimension attributes and WHO exceedance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions.health import exceedance_ratio, exceeds_threshold
from plumeline.models.dimensions import STATION_ATTRIBUTES
from plumeline.models.sensor_days import range_bucket
from plumeline.operators.keyed import join_null_safe
from plumeline.operators.sizing import task_count

# Each day of staged readings gets one bucket per this many tasks, which caps its output file count.
_TASKS_PER_BUCKET = 32


def measurement_facts(
    staged: DataFrame,
    locations: DataFrame,
    pollutants: DataFrame,
    strict: bool = False,
    by_day: bool = False,
) -> DataFrame:
    """Join staged readings to both dimensions.

    The parameter dimension has one row per unit, so the join fans each reading out to one row per
    unit ever observed for its parameter. With ``strict``, each reading appears exactly once. With
    ``by_day``, the station join uses a single shuffle that also clusters the readings by date.
    """
    readings = staged.drop(*STATION_ATTRIBUTES)
    stations = locations.select("location_id", *STATION_ATTRIBUTES)
    if by_day:
        enriched = _join_stations_by_day(readings, stations)
    else:
        enriched = join_null_safe(readings, stations, ["location_id"], "left")
    parameters = pollutants.drop("unit")
    if strict:
        parameters = parameters.distinct()
    return enriched.join(parameters, "parameter", "left").select(
        "measurement_id",
        "sensor_id",
        "location_id",
        "parameter",
        "measured_at",
        "measured_date",
        "measured_hour",
        "ingested_at",
        "city",
        "country_code",
        "location_name",
        "latitude",
        "longitude",
        F.col("display_name").alias("parameter_display_name"),
        F.col("category").alias("parameter_category"),
        "who_threshold",
        "is_pollutant",
        "value",
        "unit",
        exceeds_threshold().alias("exceeds_who_threshold"),
        exceedance_ratio().alias("who_exceedance_ratio"),
    )


def _join_stations_by_day(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Join readings to stations, co-partitioned by date and sensor bucket.

    Each bucket receives the stations it references, so readings are shuffled without station
    attributes. Bucketing by sensor also mitigates skew from high-volume stations.
    """
    num_tasks = task_count(readings)
    partition_keys = ["measured_date", "_bucket"]
    bucketed = readings.withColumn(
        "_bucket", range_bucket("sensor_id", 1 + num_tasks // _TASKS_PER_BUCKET)
    )
    bucket_stations = (
        bucketed.select(*partition_keys, "location_id")
        .distinct()
        .join(stations, "location_id")
    )
    left, right = (
        df.repartition(num_tasks, *partition_keys) for df in (bucketed, bucket_stations)
    )
    return left.join(
        right.hint("shuffle_hash"), [*partition_keys, "location_id"], "left"
    ).drop("_bucket")
