"""Processing of landed API responses: paginated, nested results with retries and failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.catalog import LOOKBACK
from plumeline.functions.clock import is_within, parse_iso_timestamp_sql
from plumeline.functions.numeric import is_finite
from plumeline.operators.keyed import first_per_key
from plumeline.operators.lineage import with_column_once
from plumeline.schemas import RAW

REQUEST_KEY = ("sensor_id", "polled_at")
PAGE_KEY = (*REQUEST_KEY, "page")

_HTTP_OK = 200


def get_first_successful_pages(responses: DataFrame) -> DataFrame:
    """Deduplicate retries, keeping the first successful response for each page."""
    return first_per_key(
        responses.filter(F.col("status") == _HTTP_OK), PAGE_KEY, ["attempt"]
    )


def flatten_pages(pages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Explode pages into one raw row per finite-valued result and city that polled its sensor.

    ``sensors`` comes from ``select_polled_sensors``. Results outside the poll's lookback window
    are dropped. Those without a parseable timestamp are kept so that staging can account for them.
    """
    polled = pages.withColumnRenamed("polled_at", "ingested_at").join(
        sensors, "sensor_id"
    )
    results = polled.select("*", F.inline("results")).filter(is_finite("value"))
    measured_at = F.expr(parse_iso_timestamp_sql("period.datetime_to.utc"))
    parsed = with_column_once(results, "measured_at", measured_at)
    should_keep = F.isnull("measured_at") | is_within(
        "measured_at", LOOKBACK, "ingested_at"
    )
    return parsed.filter(should_keep).select(*RAW.names)


def audit_requests(responses: DataFrame) -> DataFrame:
    """Check per sensor and poll that all pages succeeded and the reported result count was met."""
    is_ok = F.col("status") == _HTTP_OK
    reported_count = F.col("meta.found")
    attempts = responses.select(
        *PAGE_KEY,
        "attempt",
        is_ok.alias("ok"),
        F.coalesce(F.array_size("results"), F.lit(0)).alias("received"),
        F.when(
            reported_count.rlike(r"^\d{1,18}\z"), reported_count.try_cast("long")
        ).alias("claimed"),
    ).distinct()
    successful_attempt = F.when(F.col("ok"), F.col("attempt"))
    pages = attempts.groupBy(*PAGE_KEY).agg(
        F.max("ok").alias("ok"),
        F.count_if(~F.col("ok")).alias("failures"),
        F.min_by("received", successful_attempt).alias("received"),
        F.min_by("claimed", successful_attempt).alias("claimed"),
    )
    requests = pages.groupBy(*REQUEST_KEY).agg(
        F.count_if("ok").alias("pages_ok"),
        F.sum("failures").alias("failed_attempts"),
        F.coalesce(F.sum("received"), F.lit(0)).alias("results_received"),
        F.min_by("claimed", F.when(F.col("ok"), F.col("page"))).alias(
            "results_claimed"
        ),
        F.min("ok").alias("all_ok"),
    )
    outcome = (
        F.when(~F.col("all_ok"), "failed")
        .when(F.isnull("results_claimed"), "unknown")
        .when(F.col("results_received") < F.col("results_claimed"), "short")
        .otherwise("complete")
    )
    return requests.withColumn("outcome", outcome).drop("all_ok")
