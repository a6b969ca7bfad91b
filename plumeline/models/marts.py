"""Build the data marts: daily statistics, health risk, city ranking, trends and hourly pairs."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.catalog import CITY, PM25, RANKING_DAYS
from plumeline.functions.clock import today
from plumeline.functions.health import (
    exceedance_ratio,
    is_pollutant,
    risk_label,
    risk_score,
    who_threshold,
)
from plumeline.functions.numeric import round_half_up
from plumeline.models.dimensions import (
    aggregate_by_city,
    get_station_cities,
    with_city,
    should_broadcast,
)
from plumeline.operators.ranking import with_rank

DAILY_KEY = ("measured_date", *CITY, "parameter")


def city_daily(
    readings: DataFrame, locations: DataFrame, pollutants: DataFrame
) -> DataFrame:
    """Compute daily pollutant statistics per city, including the PM2.5 health risk.

    The result matches the fact table, which duplicates a reading for each unit of its parameter.
    To avoid that fan-out, readings are pre-aggregated by station and rolled up by city, and only
    the counts and standard deviation are adjusted for the duplicates. Bulk inputs are aggregated
    directly by city when the city lookup can be broadcast, as that join needs no shuffle.
    """
    group_by_city = should_broadcast(get_station_cities(locations), readings)
    location_keys = CITY if group_by_city else ("location_id",)
    partial_stats = (
        (with_city(readings, locations) if group_by_city else readings)
        .filter(is_pollutant())
        .withColumn("who_threshold", who_threshold())
        .withColumn("ratio", exceedance_ratio())
        .groupBy(*location_keys, "measured_date", "parameter")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(value) AS total"),
            F.expr("var_pop(value) AS variance"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("sum(ratio) AS ratios"),
            F.expr("count_if(value > who_threshold) AS exceeding"),
        )
    )
    # Express the between-station sum of squares, sum(n * (station mean - city mean)^2), with
    # covariances. Spark computes those stably; raw squares would cause catastrophic cancellation.
    between_sql = (
        "covar_pop(total, total / n) - sum(total) / sum(n) * covar_pop(n, total / n)"
    )
    city_stats = (
        (partial_stats if group_by_city else with_city(partial_stats, locations))
        .groupBy(*DAILY_KEY)
        .agg(
            F.expr("sum(n) AS readings"),
            F.expr("sum(total) / sum(n) AS mean"),
            F.expr("min(low) AS low"),
            F.expr("max(high) AS high"),
            F.expr(
                f"sum(variance * n) + count(*) * greatest({between_sql}, 0) AS squares"
            ),
            F.expr("sum(ratios) / sum(n) AS mean_ratio"),
            F.expr("sum(exceeding) AS exceeding"),
        )
    )
    parameters = pollutants.groupBy("parameter").agg(
        F.expr("count(*) AS copies"),
        F.expr("min(display_name) AS parameter_display_name"),
        F.expr("min(category) AS parameter_category"),
    )
    if should_broadcast(pollutants, readings):
        parameters = F.broadcast(parameters)
    stddev = F.expr("sqrt(try_divide(squares * copies, readings * copies - 1))")
    measures = {
        "who_threshold": who_threshold(),
        "avg_value": round_half_up("mean"),
        "min_value": round_half_up("low"),
        "max_value": round_half_up("high"),
        "stddev_value": round_half_up(stddev),
        "avg_who_ratio": round_half_up("mean_ratio"),
        "hours_exceeding_who": F.expr("exceeding * copies"),
        "measurement_count": F.expr("readings * copies"),
        "risk_score": F.when(F.col("parameter") == PM25, risk_score("mean")),
    }
    return (
        city_stats.join(parameters, "parameter", "left")
        .withColumns(measures)
        .select(*DAILY_KEY, "parameter_display_name", "parameter_category", *measures)
        .withColumn("risk_label", risk_label("risk_score"))
    )


def filter_pm25(daily: DataFrame) -> DataFrame:
    return daily.filter(F.col("parameter") == PM25)


def get_ranking_start_date(as_of: date | None) -> date:
    """Return the first date of the ranking window. ``as_of`` defaults to today in UTC."""
    return (as_of or today()) - timedelta(days=RANKING_DAYS)


def risk_scores(daily: DataFrame) -> DataFrame:
    """Return the health risk score and label for each city's daily mean PM2.5."""
    return filter_pm25(daily).select(
        "measured_date", *CITY, "avg_value", "risk_score", "risk_label"
    )


def summarize_city_pm25(daily: DataFrame, as_of: date | None = None) -> DataFrame:
    """Aggregate daily PM2.5 and health risk per city, starting 30 days before ``as_of``.

    ``current_risk_label`` is the alphabetically last label, not necessarily the latest or worst.
    """
    return (
        filter_pm25(daily)
        .filter(F.col("measured_date") >= get_ranking_start_date(as_of))
        .groupBy(*CITY)
        .agg(
            round_half_up(F.avg("avg_value")).alias("avg_pm25_30d"),
            F.max("avg_value").alias("max_pm25_30d"),
            F.min("avg_value").alias("min_pm25_30d"),
            round_half_up(F.avg("risk_score"), 1).alias("avg_risk_score"),
            F.max("risk_score").alias("max_risk_score"),
            F.max("risk_label").alias("current_risk_label"),
            F.sum("hours_exceeding_who").alias("total_hours_exceeding_who"),
            F.count("*").alias("days_with_data"),
        )
    )


def rank_cities(daily: DataFrame, as_of: date | None = None) -> DataFrame:
    """Rank ``summarize_city_pm25`` rows by mean PM2.5, most polluted first. Ties share a rank."""
    return with_rank(
        summarize_city_pm25(daily, as_of), "avg_pm25_30d", "pollution_rank"
    )


def moving_averages(daily: DataFrame) -> DataFrame:
    """Compute 7- and 3-day PM2.5 moving averages, day-over-day change and trend per city name.

    Windows count only days with data. Same-named cities in different countries form one series.
    """
    window = Window.partitionBy("city").orderBy(
        "measured_date", F.asc_nulls_last("country_code")
    )
    change = F.col("avg_value") - F.lag("avg_value").over(window)
    trend = (
        F.when(change > 0, "Worsening")
        .when(change < 0, "Improving")
        .otherwise("Stable")
    )
    return filter_pm25(daily).select(
        *DAILY_KEY,
        "avg_value",
        "risk_score",
        "risk_label",
        round_half_up(F.avg("avg_value").over(window.rowsBetween(-6, 0))).alias(
            "moving_avg_7d"
        ),
        round_half_up(F.avg("avg_value").over(window.rowsBetween(-2, 0))).alias(
            "moving_avg_3d"
        ),
        round_half_up(change).alias("day_over_day_change"),
        trend.alias("trend"),
    )


def parameter_value(parameter: str) -> Column:
    """Return ``value`` for rows matching ``parameter``, else null, for conditional aggregation."""
    return F.when(F.col("parameter") == parameter, F.col("value"))


def hourly_pairs(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Return hourly mean temperature and PM2.5 per city name, for hours where both were measured.

    Conditional aggregation computes both metrics together, avoiding a self-join.
    """
    metrics = {"temperature": "temperature", "pm25_value": PM25}
    hourly_key = ("measured_date", "measured_hour")
    sums = {
        name: F.sum(parameter_value(parameter)) for name, parameter in metrics.items()
    }
    counts = {
        f"n_{name}": F.count(parameter_value(parameter))
        for name, parameter in metrics.items()
    }
    filtered = readings.filter(F.col("parameter").isin(*metrics.values()))
    return (
        aggregate_by_city(filtered, locations, hourly_key, **sums, **counts)
        .groupBy("city", *hourly_key)
        .agg(
            *(
                F.try_divide(F.sum(name), F.sum(f"n_{name}")).alias(name)
                for name in metrics
            )
        )
        .dropna(subset=list(metrics))
    )
