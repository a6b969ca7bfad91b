"""Order-dependent operators on time series.

A window over a whole series would sort all rows of the busiest sensor in one task. These
operators sort each day of a series independently, and then order only the day-boundary rows,
one or two per day, across the series.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plumeline.functions.clock import DAY, to_micros, micros_between, period_number


def cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def get_consecutive_intervals(
    df: DataFrame, series_key: Sequence[str], time_col: str
) -> DataFrame:
    """Return ``step_start`` and ``step_end`` for each pair of consecutive rows.

    Timestamps must be unique within a series.
    """
    partitioned = _with_day(df.select(*series_key, time_col), time_col).repartition(
        *series_key, "_day"
    )
    intraday = partitioned.select(
        *series_key,
        F.lag(time_col)
        .over(Window.partitionBy(*series_key, "_day").orderBy(time_col))
        .alias("step_start"),
        F.col(time_col).alias("step_end"),
    )
    bounds = partitioned.groupBy(*series_key, "_day").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    overnight = bounds.select(
        *series_key,
        F.lag("last")
        .over(Window.partitionBy(*series_key).orderBy("_day"))
        .alias("step_start"),
        F.col("first").alias("step_end"),
    )
    return intraday.unionByName(overnight).filter(F.isnotnull("step_start"))


def find_constant_runs(
    df: DataFrame,
    series_key: Sequence[str],
    time_col: str,
    state_cols: Sequence[str],
    min_length: int = 1,
) -> DataFrame:
    """Find maximal runs of consecutive rows with the same state, using null-safe comparison.

    Returns the series key, the state columns, ``run_start``, ``run_end``, ``length`` and
    ``is_last``. Timestamps must be unique within a series.
    """
    day_window = Window.partitionBy(*series_key, "_day").orderBy(time_col)
    daily_runs = (
        _with_day(df.select(*series_key, time_col, *state_cols), time_col)
        .withColumn("_changed", ~_equals_previous(state_cols, day_window))
        .withColumn("_ends_day", F.isnull(F.lead(time_col).over(day_window)))
        .withColumn(
            "_piece", F.count_if("_changed").over(cumulative_window(day_window))
        )
        .groupBy(*series_key, "_day", "_piece", *state_cols)
        .agg(
            F.min(time_col).alias("run_start"),
            F.max(time_col).alias("run_end"),
            F.count("*").alias("length"),
            F.max("_ends_day").alias("_ends_day"),
        )
    )
    starts_day = F.col("_piece") == 1
    at_day_boundary = starts_day | F.col("_ends_day")
    # Runs that touch no day boundary are already complete, so they stay partitioned by day.
    merge_window = Window.partitionBy(*series_key, "_lane").orderBy("run_start")
    return (
        daily_runs.filter(at_day_boundary | (F.col("length") >= min_length))
        .withColumn("_lane", F.when(~at_day_boundary, F.col("_day")))
        .withColumn(
            "_changed", ~(starts_day & _equals_previous(state_cols, merge_window))
        )
        .withColumn(
            "is_last",
            at_day_boundary & F.isnull(F.lead("run_start").over(merge_window)),
        )
        .withColumn(
            "_run", F.count_if("_changed").over(cumulative_window(merge_window))
        )
        .groupBy(*series_key, "_lane", "_run", *state_cols)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("length").alias("length"),
            F.max("is_last").alias("is_last"),
        )
        .filter(F.col("length") >= min_length)
        .drop("_lane", "_run")
    )


def group_into_spans(
    df: DataFrame,
    series_key: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Aggregate rows into spans (``first_seen``, ``last_seen``, ``reports``).

    No span is longer than ``max_gap``.
    """
    spans = df.groupBy(
        *series_key, period_number(time_col, max_gap).alias("_period")
    ).agg(
        F.min(time_col).alias("first_seen"),
        F.max(time_col).alias("last_seen"),
        F.count("*").alias("reports"),
        *aggregates,
    )
    return spans.drop("_period")


def merge_spans(
    spans: DataFrame, series_key: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge spans that overlap or are at most ``max_gap`` apart, summing their report counts."""
    window = Window.partitionBy(*series_key).orderBy("first_seen", "last_seen")
    gap_micros = micros_between(
        F.max("last_seen").over(preceding_window(window)), "first_seen"
    )
    return (
        spans.withColumn("_starts", gap_micros > to_micros(max_gap))
        .withColumn("_span", F.count_if("_starts").over(window))
        .groupBy(*series_key, "_span")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("reports").alias("reports"),
        )
        .drop("_span")
    )


def fill_calendar(
    df: DataFrame, series_key: Sequence[str], date_col: str, overhang: int = 0
) -> DataFrame:
    """Add null rows for missing dates in a daily series and for ``overhang`` days after its end."""
    next_date = F.lead(date_col).over(Window.partitionBy(*series_key).orderBy(date_col))
    end_date = F.coalesce(F.date_sub(next_date, 1), F.date_add(date_col, overhang))
    spans = df.withColumn("_until", end_date)
    # Fill gaps one year at a time, since a faulty clock can produce a gap of millions of days.
    start_day = F.unix_date(date_col)
    end_day = F.unix_date("_until")
    dates = (
        spans.withColumn("_from", F.explode(F.sequence(start_day, end_day, F.lit(365))))
        .withColumn(
            "_date",
            F.explode(F.sequence("_from", F.least(F.col("_from") + 364, end_day))),
        )
        .withColumn("_date", F.date_from_unix_date("_date"))
    )
    value_cols = [
        F.when(F.col("_date") == F.col(date_col), F.col(name)).alias(name)
        for name in df.columns
        if name not in (*series_key, date_col)
    ]
    return dates.select(*series_key, F.col("_date").alias(date_col), *value_cols)


def calendar_window(
    series_key: Sequence[str], date_col: str, start: int, end: int = 0
) -> WindowSpec:
    """Return a range window from ``start`` to ``end`` days relative to the current row's date."""
    return (
        Window.partitionBy(*series_key)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start, end)
    )


def streak_id(series_key: Sequence[str], date_col: str) -> Column:
    """Return an id for each run of consecutive dates in a daily series (gaps and islands)."""
    return F.unix_date(date_col) - F.row_number().over(
        Window.partitionBy(*series_key).orderBy(date_col)
    )


def _with_day(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("_day", period_number(time_col, DAY))


def _equals_previous(state_cols: Sequence[str], window: WindowSpec) -> Column:
    return F.struct(*state_cols).eqNullSafe(F.lag(F.struct(*state_cols)).over(window))
