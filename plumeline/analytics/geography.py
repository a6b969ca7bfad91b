"""Distance-based geospatial reports. Co-located stations are processed as a single point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.catalog import CITY
from plumeline.functions.geo import is_valid_position
from plumeline.functions.numeric import round_float_noise
from plumeline.ingest.coverage import (
    get_valid_city_centres,
    get_valid_station_positions,
)
from plumeline.operators.components import with_component
from plumeline.operators.keyed import join_null_safe
from plumeline.operators.lineage import materialize
from plumeline.operators.sequences import streak_id
from plumeline.operators.spatial import (
    POSITION_COLUMNS,
    find_nearby_grid_points,
    find_middle_values_nearby,
    build_proximity_edges,
)


def compute_station_daily_means(pm25: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the daily mean ``avg_pm25`` for each station with valid coordinates."""
    positions = locations.select("location_id", "latitude", "longitude").toDF(
        "location_id", *POSITION_COLUMNS
    )
    daily_means = pm25.groupBy("location_id", "measured_date").agg(
        F.avg("value").alias("avg_pm25")
    )
    return daily_means.join(
        positions.filter(is_valid_position(*POSITION_COLUMNS)), "location_id"
    )


def compare_with_neighbours(
    daily_means: DataFrame, radius_km: float = 25.0, max_ratio: float = 2.0
) -> DataFrame:
    """Compare each ``compute_station_daily_means`` row with the median of other stations in range.

    Co-located stations have the same neighbourhood, so values are collected once per position.
    Each station's leave-one-out median is derived from the three middle values: excluding its own
    value shifts every lookup index from that point on up by one.
    """
    daily_means = materialize(
        daily_means.withColumn("day", F.unix_date("measured_date"))
    )
    middle_values = find_middle_values_nearby(daily_means, "avg_pm25", "day", radius_km)

    station_mean = F.col("avg_pm25")
    middle = F.col("middle")
    neighbour_count = F.col("n") - 1
    low, high = (
        F.when(middle[i] < station_mean, middle[i]).otherwise(middle[i + 1])
        for i in (0, 1)
    )
    median = F.when(neighbour_count % 2 == 1, low).otherwise((low + high) / 2)
    ratio = F.try_divide(station_mean, median)
    is_suspect = F.coalesce(
        ~round_float_noise(ratio).between(1 / max_ratio, max_ratio), F.lit(False)
    )
    return daily_means.join(
        middle_values.filter(neighbour_count >= 2), [*POSITION_COLUMNS, "day"]
    ).select(
        "location_id",
        "measured_date",
        station_mean,
        neighbour_count.alias("neighbours"),
        median.alias("neighbour_median"),
        ratio.alias("ratio"),
        is_suspect.alias("is_suspect"),
    )


def interpolate_grid(
    daily_means: DataFrame, radius_km: float = 15.0, points_per_degree: int = 10
) -> DataFrame:
    """Interpolate station daily means onto a grid by inverse squared distance (floored at 1 km)."""
    position_totals = daily_means.groupBy(*POSITION_COLUMNS, "measured_date").agg(
        F.count("*").alias("n"), F.sum("avg_pm25").alias("total")
    )
    weight = F.greatest("distance_km", F.lit(1.0)) ** -2
    return (
        find_nearby_grid_points(position_totals, radius_km, points_per_degree)
        .groupBy("measured_date", "lat_index", "lon_index")
        .agg(
            F.sum("n").alias("stations"),
            (F.sum(weight * F.col("total")) / F.sum(weight * F.col("n"))).alias("pm25"),
        )
    )


def group_into_sites(stations: DataFrame, radius_km: float = 0.5) -> DataFrame:
    """Cluster nearby registered stations into connected components, labelled by smallest id."""
    edges = build_proximity_edges(
        get_valid_station_positions(stations), "location_id", radius_km
    )
    site_members = with_component(
        stations.select("location_id"), "location_id", edges, "site_id"
    )
    site_sizes = site_members.groupBy("site_id").agg(F.count("*").alias("site_size"))
    return join_null_safe(site_members, site_sizes, ["site_id"])


def detect_smog_events(
    city_days: DataFrame,
    cities: DataFrame,
    radius_km: float = 100.0,
    min_score: int = 4,
) -> DataFrame:
    """Cluster high-PM2.5 city days within ``radius_km`` and at most one day apart into events.

    A city's consecutive high days always belong to the same event, so these episodes are the graph
    nodes. Each episode is extended by one day, so two episodes overlap if and only if they contain
    dates at most one day apart.
    """
    episodes = materialize(
        city_days.filter(F.col("risk_score") >= min_score)
        .withColumn("streak", streak_id(CITY, "measured_date"))
        .groupBy(*CITY, "streak")
        .agg(
            F.min("measured_date").alias("start_date"),
            F.max("measured_date").alias("end_date"),
            F.count("*").alias("days"),
            F.max("avg_value").alias("peak"),
        )
        .join(get_valid_city_centres(cities), list(CITY))
        .withColumn("spell", F.monotonically_increasing_id())
    )
    dates = F.sequence("start_date", F.date_add("end_date", 1))
    episode_days = episodes.withColumn("date", F.explode(dates))
    edges = build_proximity_edges(episode_days, "spell", radius_km, layer=["date"])
    first_episode = F.min(F.struct("start_date", *CITY))
    return (
        with_component(episodes, "spell", edges, "event")
        .groupBy("event")
        .agg(
            first_episode["start_date"].alias("start_date"),
            first_episode["city"].alias("first_city"),
            first_episode["country_code"].alias("first_country_code"),
            F.max("end_date").alias("end_date"),
            F.sum("days").alias("city_days"),
            F.count_distinct(*CITY).alias("city_count"),
            F.max("peak").alias("peak_pm25"),
        )
        .drop("event")
    )
