"""Outlier-robust long-term trends using Theil-Sen slopes and Mann-Kendall tests."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.catalog import CITY
from plumeline.functions.numeric import round_float_noise
from plumeline.operators.kernels import compute_slope_statistics

# Critical z-value for a two-sided test at the 5% significance level.
SIGNIFICANT_Z = 1.96


def compute_long_term_trends(daily_mart: DataFrame) -> DataFrame:
    """Compute the median pairwise slope and Mann-Kendall test for each city and pollutant.

    A series has at most one row per calendar day, so it fits in a single task. Pairs are generated
    within that task in bounded batches and are never shuffled.
    """

    @F.arrow_udf("struct<slope: double, net_rises: long, tied: double>")
    def compute_trend_stats(day_arrays: pa.Array, mean_arrays: pa.Array) -> pa.Array:
        results = []
        for epoch_days, means in zip(day_arrays, mean_arrays):
            values = means.values.to_numpy()
            slope, net_rises = compute_slope_statistics(
                epoch_days.values.to_numpy(), values
            )
            ties = np.unique(values, return_counts=True)[1].astype(float)
            results.append(
                (slope, net_rises, (ties * (ties - 1) * (2 * ties + 5)).sum())
            )
        field_types = {
            "slope": pa.float64(),
            "net_rises": pa.int64(),
            "tied": pa.float64(),
        }
        return pa.array(results, pa.struct(field_types))

    point = F.struct(F.unix_date("measured_date").alias("day"), "avg_value")
    n = F.col("days").cast("double")
    s_stat = F.col("found.net_rises")
    variance = (n * (n - 1) * (2 * n + 5) - F.col("found.tied")) / 18
    z = F.when(s_stat == 0, 0.0).otherwise(
        (s_stat - F.signum(s_stat)) / F.sqrt(variance)
    )
    trend = (
        F.when(round_float_noise(z) > SIGNIFICANT_Z, "Worsening")
        .when(round_float_noise(z) < -SIGNIFICANT_Z, "Improving")
        .otherwise("Stable")
    )
    return (
        daily_mart.filter(F.isnotnull("city"))
        .groupBy(*CITY, "parameter")
        .agg(
            F.count("*").alias("days"),
            F.sort_array(F.collect_list(point)).alias("series"),
        )
        .withColumn("found", compute_trend_stats("series.day", "series.avg_value"))
        .select(
            *CITY,
            "parameter",
            "days",
            F.round("found.slope", 10).alias("slope_per_day"),
            s_stat.alias("net_rises"),
            z.alias("z_score"),
            trend.alias("trend"),
        )
    )
