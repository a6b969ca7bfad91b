"""City and station reports. These read materialized models if the input folder contains them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumeline.analytics import (
    city_days,
    city_hours,
    dashboards,
    distributions,
    frost,
    geography,
    risk_history,
    stations,
    trends,
)
from plumeline.catalog import PARAMETER_NAMES, PM25, WEATHER, WHO_THRESHOLDS
from plumeline.models import marts
from plumeline.models.star import open_star
from plumeline.sources.inputs import Inputs


def dashboard_top10_cities(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return the ten most polluted cities by mean daily PM2.5 over the last 30 days."""
    return dashboards.rank_most_polluted_cities(
        marts.summarize_city_pm25(open_star(spark, folder).daily(PM25), as_of)
    )


def dashboard_city_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly PM2.5 level and trend direction for each city."""
    return dashboards.compute_weekly_trend(
        marts.moving_averages(open_star(spark, folder).daily(PM25))
    )


def dashboard_kpi_7d(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Compare each city's latest 7-day average with the health threshold and the previous week."""
    averages = marts.moving_averages(open_star(spark, folder).daily(PM25))
    return dashboards.compute_latest_kpis(averages, as_of)


def dashboard_station_map(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return the latest PM2.5 reading and risk band for every station with coordinates."""
    star = open_star(spark, folder)
    return dashboards.build_station_map(star.readings(PM25), star.locations, as_of)


def daily_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact daily median and 95th percentile per city and pollutant."""
    star = open_star(spark, folder)
    return distributions.daily_quantiles(star.readings(), star.locations)


def approx_daily_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate daily median and 95th percentile per city and pollutant."""
    star = open_star(spark, folder)
    return distributions.estimated_daily_quantiles(star.readings(), star.locations)


def approx_window_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate PM2.5 percentiles per country over a trailing 30-day window."""
    star = open_star(spark, folder)
    return distributions.estimated_period_quantiles(star.readings(PM25), star.locations)


def temperature_pm25_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the linear and rank correlations between hourly temperature and PM2.5 per city."""
    star = open_star(spark, folder)
    pairs = marts.hourly_pairs(
        star.packed_readings("temperature", PM25), star.locations
    )
    return city_hours.temperature_correlation(pairs)


def temperature_pm25_pairs_celsius(spark: SparkSession, folder: str) -> DataFrame:
    """Pair hourly temperature in Celsius with PM2.5, including sub-zero temperatures."""
    raw = Inputs(spark, folder).read("raw_measurements")
    star = open_star(spark, folder)
    return frost.build_celsius_pairs(raw, star.readings(PM25), star.locations)


def parameter_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise parameter correlations per city, over the hours in which both have data."""
    star = open_star(spark, folder)
    hourly_means = city_hours.hourly_means(star.packed_readings(), star.locations)
    return city_hours.correlation_matrix(hourly_means)


def moving_average_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moving averages of daily PM2.5 over calendar days, including days with no data."""
    return city_days.compute_calendar_moving_averages(
        open_star(spark, folder).city_days()
    )


def ranking_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute historical daily city rankings with day-over-day rank changes."""
    return city_days.compute_historical_rankings(open_star(spark, folder).city_days())


def country_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly PM2.5 and days per risk band at city, country and global level."""
    return city_days.compute_monthly_rollup(open_star(spark, folder).daily(PM25))


def exceedance_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find consecutive days on which a city's mean exceeded a pollutant's health threshold."""
    return city_days.find_exceedance_episodes(
        open_star(spark, folder).daily(*WHO_THRESHOLDS)
    )


def dominant_pollutant(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pollutant with the highest ratio to its threshold per city and day."""
    return city_days.rank_top_pollutants(
        open_star(spark, folder).daily(*WHO_THRESHOLDS)
    )


def risk_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency of day-over-day transitions between PM2.5 risk bands per city."""
    return city_days.compute_band_transitions(open_star(spark, folder).city_days())


def risk_score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Track each city's daily PM2.5 risk score across polls as late and revised readings arrive."""
    raw = Inputs(spark, folder).read("raw_measurements")
    return risk_history.risk_versions(raw, open_star(spark, folder).locations)


def city_long_term_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trend per city and pollutant over its full history."""
    return trends.compute_long_term_trends(open_star(spark, folder).daily())


def true_exceedance_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Count the clock hours per day in which a city exceeded each health threshold."""
    star = open_star(spark, folder)
    return city_hours.hours_over_threshold(
        star.packed_readings(*WHO_THRESHOLDS), star.locations
    )


def unit_harmonized_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily city means after converting ppm and ppb to the health threshold unit."""
    star = open_star(spark, folder)
    return city_hours.harmonized_daily_means(
        star.readings(*WHO_THRESHOLDS), star.locations
    )


def diurnal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each parameter's hour-of-day profile for weekdays and weekends."""
    star = open_star(spark, folder)
    return city_hours.course_of_day(star.packed_readings(), star.locations)


def station_hotspots(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return the three most polluted stations in each city over the last 30 days."""
    star = open_star(spark, folder)
    return stations.find_hotspots(star.readings(PM25), star.locations, as_of)


def hourly_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Build an hourly PM2.5 series per station, with short gaps interpolated and flagged."""
    return stations.interpolate_short_gaps(_load_station_readings(spark, folder, PM25))


def station_hourly_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot all fourteen parameters into columns, with one row per station and hour."""
    return stations.pivot_hourly_readings(
        _load_station_readings(spark, folder, *PARAMETER_NAMES)
    )


def station_rolling_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling 24-hour and 8-hour means per station for each pollutant with a threshold."""
    return stations.compute_rolling_means(
        _load_station_readings(spark, folder, *WHO_THRESHOLDS)
    )


def pm25_with_last_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each PM2.5 reading with the most recent temperature and humidity at its station."""
    return stations.with_last_weather(
        _load_station_readings(spark, folder, PM25, *WEATHER)
    )


def station_neighbour_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each station's daily PM2.5 with neighbouring stations to detect outliers."""
    star = open_star(spark, folder)
    daily_means = geography.compute_station_daily_means(
        star.readings(PM25), star.locations
    )
    return geography.compare_with_neighbours(daily_means)


def pm25_grid_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate daily station PM2.5 means onto a map grid using inverse distance weighting."""
    star = open_star(spark, folder)
    return geography.interpolate_grid(
        geography.compute_station_daily_means(star.readings(PM25), star.locations)
    )


def station_site_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster co-located stations into sites to avoid double-counting a location."""
    return geography.group_into_sites(Inputs(spark, folder).read("stations"))


def regional_smog_events(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster unhealthy days in neighbouring cities into spatiotemporal smog events."""
    cities = Inputs(spark, folder).read("cities")
    return geography.detect_smog_events(open_star(spark, folder).city_days(), cities)


def _load_station_readings(
    spark: SparkSession, folder: str, *parameters: str
) -> DataFrame:
    return open_star(spark, folder).bare_readings(*parameters, details=["location_id"])
