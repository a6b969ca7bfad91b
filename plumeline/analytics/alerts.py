"""PM2.5 alerts with hysteresis.

The third consecutive reading above 55 raises an alert, and the next at or below 35 clears it.
Alerts are computed in two steps, so no task sorts a sensor's full history and a streaming job
recomputes only the days that changed: ``build_daily_segments`` collapses each day into a few
segments, and ``resolve_alert_state`` propagates the state across days using those segments.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plumeline.functions.clock import utc_date
from plumeline.operators.sequences import preceding_window, cumulative_window

ALERT_RAISE_THRESHOLD = 55.0
ALERT_CLEAR_THRESHOLD = 35.0
MIN_CONSECUTIVE_READINGS = 3


def build_daily_segments(pm25: DataFrame) -> DataFrame:
    """Collapse consecutive readings into segments per sensor and day.

    Readings in a segment share an alert state regardless of other days. The first two and last
    two readings of a day stay unmerged because they can complete a streak across midnight.
    Segments between two clearing readings on the same day are ``enclosed``: they are independent
    of other days and are kept only if they belong to an alert.
    """
    readings = pm25.select(
        "sensor_id",
        utc_date("measured_at").alias("day"),
        F.col("measured_at").alias("start"),
        "location_id",
        "value",
        (F.col("value") > ALERT_RAISE_THRESHOLD).alias("high"),
        (F.col("value") <= ALERT_CLEAR_THRESHOLD).alias("clears"),
    )
    day_window = Window.partitionBy("sensor_id", "day").orderBy("start")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_clears = F.count_if("clears").over(preceding_window(day_window))
    is_day_boundary = F.isnull(
        F.lag("start", MIN_CONSECUTIVE_READINGS - 1).over(day_window)
    ) | F.isnull(F.lead("start", MIN_CONSECUTIVE_READINGS - 1).over(day_window))
    flagged = readings.withColumns(
        {
            "stretch": prior_clears,
            "enclosed": (prior_clears > 0)
            & (prior_clears < F.count_if("clears").over(full_day_window)),
            "single": F.when(F.col("clears") | is_day_boundary, F.col("start")),
            "raised": _is_raised(F.lit(False), day_window),
        }
    ).withColumn("was_raised", F.lag("raised", 1, False).over(day_window))
    return (
        flagged.filter(~F.col("enclosed") | F.col("raised") | F.col("was_raised"))
        .groupBy(
            "sensor_id", "day", "enclosed", "raised", "clears", "stretch", "single"
        )
        .agg(
            F.min("start").alias("start"),
            F.min_by("location_id", "start").alias("location_id"),
            F.count("*").alias("readings"),
            F.max("value").alias("peak"),
            F.min("high").alias("high"),
        )
        .drop("stretch", "single")
    )


def resolve_alert_state(segments: DataFrame) -> DataFrame:
    """Add ``in_alert`` and ``closed_at`` (the next clearing reading's time) to each segment."""
    lane_window = Window.partitionBy("sensor_id", "lane")
    cleared_at = F.min(F.when(F.col("clears"), F.col("start")))
    return (
        segments.withColumn("lane", F.when(F.col("enclosed"), F.col("day")))
        .withColumn(
            "in_alert", _is_raised(F.col("raised"), lane_window.orderBy("start"))
        )
        .withColumn(
            "closed_at",
            cleared_at.over(cumulative_window(lane_window.orderBy(F.desc("start")))),
        )
        .drop("lane")
    )


def aggregate_alerts(resolved_segments: DataFrame) -> DataFrame:
    """Aggregate resolved segments into alerts. Open alerts have a null ``closed_at``."""
    return (
        resolved_segments.filter("in_alert")
        .groupBy("sensor_id", "closed_at")
        .agg(
            F.min("start").alias("opened_at"),
            F.min_by("location_id", "start").alias("location_id"),
            F.sum("readings").alias("readings"),
            F.max("peak").alias("peak_value"),
        )
        .select(
            "sensor_id",
            "opened_at",
            "closed_at",
            "location_id",
            "readings",
            "peak_value",
        )
    )


def _is_raised(already_raised: Column, window: WindowSpec) -> Column:
    """Return whether an alert has been raised and not yet cleared as of the current row."""
    has_high_streak = F.least(
        *(
            F.lag("high", offset, False).over(window)
            for offset in range(MIN_CONSECUTIVE_READINGS)
        )
    )
    raised_at = F.max(F.when(already_raised | has_high_streak, F.col("start"))).over(
        cumulative_window(window)
    )
    cleared_at = F.max(F.when(F.col("clears"), F.col("start"))).over(
        cumulative_window(window)
    )
    return F.coalesce(raised_at > cleared_at, raised_at.isNotNull())
