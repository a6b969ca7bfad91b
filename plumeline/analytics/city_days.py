"""Reports on the daily mart. Window partitions contain at most one row per calendar day.

``city_days`` holds the mart's PM2.5 rows with a non-null city.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.catalog import CITY, RANKING_DAYS, RISK_BANDS
from plumeline.functions.numeric import round_half_up
from plumeline.models.marts import filter_pm25
from plumeline.operators.lineage import materialize
from plumeline.operators.ranking import with_rank
from plumeline.operators.sequences import calendar_window, fill_calendar, streak_id


def compute_calendar_moving_averages(city_days: DataFrame) -> DataFrame:
    """Compute moving averages over 7 and 3 calendar days, adding rows for missing dates."""
    window_7d = calendar_window(CITY, "measured_date", -6)
    window_3d = calendar_window(CITY, "measured_date", -2)
    daily_means = city_days.select(*CITY, "measured_date", "avg_value")
    return fill_calendar(daily_means, CITY, "measured_date").withColumns(
        {
            "days_7d": F.count("avg_value").over(window_7d),
            "moving_avg_7d": round_half_up(F.avg("avg_value").over(window_7d)),
            "moving_avg_3d": round_half_up(F.avg("avg_value").over(window_3d)),
        }
    )


def compute_historical_rankings(city_days: DataFrame) -> DataFrame:
    """Compute the 30-day city ranking and day-over-day rank change for every date with data."""
    daily_means = materialize(
        city_days.select(*CITY, F.col("measured_date").alias("as_of"), "avg_value")
    )
    ranking_window = calendar_window(CITY, "as_of", -RANKING_DAYS)
    rolling_means = (
        fill_calendar(daily_means, CITY, "as_of", overhang=RANKING_DAYS)
        .select(
            "as_of",
            *CITY,
            round_half_up(F.avg("avg_value").over(ranking_window)).alias(
                "avg_pm25_30d"
            ),
            F.count("avg_value").over(ranking_window).alias("days_with_data"),
        )
        .filter(F.col("days_with_data") > 0)
        .join(daily_means.select("as_of").distinct(), "as_of", "left_semi")
    )
    ranked = with_rank(
        rolling_means, "avg_pm25_30d", "pollution_rank", within=["as_of"]
    )
    prev_day_rank = F.max("pollution_rank").over(calendar_window(CITY, "as_of", -1, -1))
    return ranked.withColumn("rank_change", prev_day_rank - F.col("pollution_rank"))


def compute_monthly_rollup(daily_mart: DataFrame) -> DataFrame:
    """Roll up monthly PM2.5 by city, country and world; ``level`` separates subtotals from nulls."""
    month, country, city = map(F.col, ("month_start", "country_code", "city"))
    rollup_level = (
        F.when(F.grouping(country) == 1, "world")
        .when(F.grouping(city) == 1, "country")
        .otherwise("city")
    )
    aggregations = {
        "city_days": F.count("*"),
        "avg_pm25": F.avg("avg_value"),
        "peak_pm25": F.max("avg_value"),
        **{
            f"days_score_{band.score}": F.count_if(F.col("risk_score") == band.score)
            for band in RISK_BANDS
        },
    }
    return (
        filter_pm25(daily_mart)
        .withColumn("month_start", F.trunc("measured_date", "month"))
        .groupingSets(
            [[month, country, city], [month, country], [month]], month, country, city
        )
        .agg(
            rollup_level.alias("level"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .select(month, "level", country, city, *aggregations)
    )


def find_exceedance_episodes(daily_mart: DataFrame) -> DataFrame:
    """Find runs of consecutive dates on which a city's daily mean exceeded the WHO threshold."""
    series_keys = (*CITY, "parameter")
    peak = F.min(F.struct(-F.col("avg_value"), "measured_date"))
    return (
        daily_mart.filter(
            F.isnotnull("city") & (F.col("avg_value") > F.col("who_threshold"))
        )
        .withColumn("streak", streak_id(series_keys, "measured_date"))
        .groupBy(*series_keys, "streak")
        .agg(
            F.min("measured_date").alias("start_date"),
            F.max("measured_date").alias("end_date"),
            F.count("*").alias("days"),
            F.max("avg_value").alias("peak_value"),
            peak["measured_date"].alias("peak_date"),
            F.avg("avg_value").alias("mean_value"),
        )
        .drop("streak")
    )


def rank_top_pollutants(daily_mart: DataFrame) -> DataFrame:
    """Return the two pollutants with the highest WHO threshold ratio per city and day."""
    ratio = F.col("avg_who_ratio")
    # Only the five parameters with a threshold have a ratio, so the collected list is bounded.
    ranked_pollutants = F.sort_array(F.collect_list(F.struct(-ratio, "parameter")))[
        "parameter"
    ]
    return (
        daily_mart.filter(F.isnotnull("city") & ratio.isNotNull())
        .groupBy("measured_date", *CITY)
        .agg(
            F.get(ranked_pollutants, 0).alias("parameter"),
            F.max(ratio).alias("avg_who_ratio"),
            F.get(ranked_pollutants, 1).alias("runner_up"),
            F.count("*").alias("pollutants"),
            F.count_if(ratio > 1).alias("pollutants_over"),
        )
    )


def compute_band_transitions(city_days: DataFrame) -> DataFrame:
    """Compute day-over-day risk band transition counts and probabilities for each city."""
    prev_day_score = F.max("risk_score").over(
        calendar_window(CITY, "measured_date", -1, -1)
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy(*CITY, "from_score"))
    return (
        city_days.select(
            *CITY,
            prev_day_score.alias("from_score"),
            F.col("risk_score").alias("to_score"),
        )
        .filter(F.isnotnull("from_score"))
        .groupBy(*CITY, "from_score", "to_score")
        .agg(F.count("*").alias("transitions"))
        .withColumn("probability", F.col("transitions") / total_outgoing)
    )
