"""Least-squares regressions per city and per sensor.

They are solved in closed form from covariances, which Spark aggregates map-side. A million small
fits therefore need only one shuffle, and no group is ever collected into memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.catalog import CITY, PM25
from plumeline.functions.clock import hour_start
from plumeline.functions.numeric import round_float_noise, varies
from plumeline.models.dimensions import aggregate_by_city
from plumeline.models.marts import parameter_value
from plumeline.operators.keyed import join_null_safe
from plumeline.operators.lineage import materialize
from plumeline.operators.quantiles import exact_quantiles

# Above this squared correlation, temperature and humidity are too collinear to fit separately.
MAX_COLLINEARITY = 0.999999


def fit_weather_regressions(
    readings: DataFrame, locations: DataFrame, min_hours: int = 48
) -> DataFrame:
    """Fit a linear regression of hourly PM2.5 on temperature and humidity for each city.

    The fit is null if any of the three variables is constant or the predictors are collinear.
    Readings may be packed, in which case they are joined to cities as one row per sensor and day.
    """
    variables = {"p": PM25, "t": "temperature", "h": "humidity"}
    sums = {x: F.sum(parameter_value(name)) for x, name in variables.items()}
    counts = {f"n_{x}": F.count(parameter_value(name)) for x, name in variables.items()}
    moments = (
        aggregate_by_city(
            readings, locations, ["measured_date", "measured_hour"], **sums, **counts
        )
        .dropna(subset=list(variables))
        .withColumns(
            {x: round_float_noise(F.try_divide(x, f"n_{x}")) for x in variables}
        )
        .groupBy(*CITY)
        .agg(
            F.count("*").alias("hours"),
            F.least(*map(varies, variables)).alias("all_vary"),
            *(F.avg(x).alias(x) for x in variables),
            *(
                F.covar_pop(x, y).alias(x + y)
                for x, y in ("pp", "tt", "hh", "th", "pt", "ph")
            ),
        )
        .filter(F.col("hours") >= min_hours)
    )
    is_solvable = f"all_vary AND th * th <= {MAX_COLLINEARITY} * tt * hh"
    with_determinant = moments.withColumn(
        "determinant", F.expr(f"if({is_solvable}, tt * hh - th * th, NULL)")
    )
    slopes = {
        "temperature_coef": F.expr("try_divide(pt * hh - ph * th, determinant)"),
        "humidity_coef": F.expr("try_divide(ph * tt - pt * th, determinant)"),
    }
    return with_determinant.withColumns(slopes).selectExpr(
        *CITY,
        "hours",
        "p - temperature_coef * t - humidity_coef * h AS intercept",
        *slopes,
        "try_divide(temperature_coef * pt + humidity_coef * ph, pp) AS r_squared",
    )


def fit_sensor_calibrations(
    pm25: DataFrame, min_sensors: int = 3, min_hours: int = 24
) -> DataFrame:
    """Fit a linear calibration from each sensor's hourly values to its station's hourly median."""
    station_hour_key = ("location_id", "hour_start")
    hourly = materialize(
        pm25.filter(F.isnotnull("location_id"))
        .groupBy(
            "location_id", hour_start("measured_at").alias("hour_start"), "sensor_id"
        )
        .agg(round_float_noise(F.avg("value")).alias("own"))
    )
    medians = exact_quantiles(hourly, station_hour_key, "own", {"median": 0.5}).filter(
        F.col("n") >= min_sensors
    )

    # Fit the difference from the median, not the median itself, to avoid catastrophic cancellation.
    value = F.col("own")
    error = F.col("median") - F.col("own")
    error_slope = F.when(
        varies(value), F.try_divide(F.covar_pop(error, value), F.var_pop(value))
    )
    mse_before = F.avg(error * error)
    residual_variance = F.greatest(
        F.var_pop(error) - error_slope * F.covar_pop(error, value), F.lit(0.0)
    )
    fit: dict[str, Column] = {
        "intercept": F.avg(error) - error_slope * F.avg(value),
        "slope": 1 + error_slope,
        "rmse_before": F.sqrt(mse_before),
        "rmse_after": F.when(
            error_slope.isNotNull(), F.sqrt(F.least(residual_variance, mse_before))
        ),
    }
    return (
        join_null_safe(hourly, medians, station_hour_key)
        .groupBy("location_id", "sensor_id")
        .agg(
            F.count("*").alias("hours"),
            *(F.round(x, 6).alias(name) for name, x in fit.items()),
        )
        .filter(F.col("hours") >= min_hours)
    )
