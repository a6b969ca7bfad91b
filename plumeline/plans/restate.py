"""Apply a topic of corrections to the readings and restate the daily health risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.catalog import CITY, PM25
from plumeline.functions.clock import parse_iso_timestamp_sql
from plumeline.functions.health import risk_score
from plumeline.functions.json_text import long_sql
from plumeline.functions.numeric import is_finite, round_half_up
from plumeline.ingest.messages import decode_messages, is_broken
from plumeline.models.dimensions import with_city
from plumeline.models.staging import (
    READING_KEY,
    to_staging_schema,
    normalize_parameter,
    filter_by_parameters,
    valid_deliveries,
)
from plumeline.operators.keyed import first_per_key
from plumeline.operators.lineage import temporary_steps
from plumeline.operators.sieve import split_by_bloom_filter
from plumeline.operators.sizing import tune_for_input
from plumeline.plans.build import build_models
from plumeline.plans.layout import store_model
from plumeline.schemas import MESSAGES, RAW
from plumeline.sources.warehouse import Warehouse

_CORRECTED_COLUMNS = ("value", "location_id")


def restate_risk(
    raw: DataFrame, messages: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return the PM2.5 reading count, mean and risk per city and day, before and after corrections.

    The key ``sensor_id|measured_at|parameter`` identifies a reading, and only its latest message
    applies: a valid value upserts the reading, and anything else deletes it. Stations keep their
    city from the uncorrected dimension.

    Writes ``corrected_readings``, ``restated_risk_scores`` and, for malformed messages and keys,
    ``unusable_corrections``. All depend only on the two inputs, so the job is idempotent.
    """
    build_models(raw, warehouse, select=["dim_location"])
    staged = warehouse.read("stg_measurements")
    with tune_for_input(raw), temporary_steps() as store:
        keyed = store(_with_reading_key(decode_messages(messages)))
        unusable = keyed.filter(F.isnotnull("reason")).select(*MESSAGES.names, "reason")
        warehouse.store("unusable_corrections", unusable)
        latest_first = [F.desc("msg_offset"), F.desc("partition_id")]
        latest_messages = first_per_key(
            keyed.filter(F.isnull("reason")), READING_KEY, latest_first
        )
        corrections = store(latest_messages.select(*RAW.names))
        candidates, unaffected = split_by_bloom_filter(staged, corrections, READING_KEY)
        merged = _apply_corrections(store(candidates), corrections).hint(
            "rebalance", "measured_date"
        )
        corrected = store_model(
            warehouse, "corrected_readings", merged.unionByName(unaffected)
        )
    restated = _compare_daily_risk(staged, corrected, warehouse.read("dim_location"))
    return warehouse.store("restated_risk_scores", restated)


def _with_reading_key(decoded: DataFrame) -> DataFrame:
    """Parse the reading key from the message key, and set ``reason`` for unusable messages."""
    sensor, time, parameter = (
        f"get(split(msg_key, '[|]', 3), {part})" for part in range(3)
    )
    keyed = decoded.withColumns(
        {
            "sensor_id": F.expr(long_sql(sensor)),
            "measured_at": F.expr(parse_iso_timestamp_sql(time)),
            "parameter": F.expr(parameter),
        }
    )
    reason = (
        F.when(is_broken(), F.col("reason"))
        .when(F.isnull("msg_key"), "no_key")
        .when(F.greatest(*map(F.isnull, READING_KEY)), "unreadable_key")
    )
    return keyed.withColumns(
        {"parameter": normalize_parameter(), "reason": reason}
    ).drop("irregular")


def _apply_corrections(staged: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge corrections into the staged readings as updates, inserts and deletes."""
    key = list(READING_KEY)
    upserts = corrections.filter(is_finite("value") & (F.col("value") >= 0))
    updated = staged.drop(*_CORRECTED_COLUMNS).join(
        upserts.select(*key, *_CORRECTED_COLUMNS), key
    )
    inserted = to_staging_schema(
        valid_deliveries(upserts.join(updated.select(*key), key, "anti"))
    )
    unchanged = staged.join(corrections, key, "anti")
    return inserted.unionByName(updated).unionByName(unchanged)


def _compare_daily_risk(
    before: DataFrame, after: DataFrame, locations: DataFrame
) -> DataFrame:
    sides = ("before", "after")

    def select_pm25(readings: DataFrame, side: str) -> DataFrame:
        pm25 = filter_by_parameters(readings, [PM25])
        return pm25.select("location_id", "measured_date", F.col("value").alias(side))

    def mean_sql(side: str) -> str:
        return f"try_divide(sum(total_{side}), sum(n_{side}))"

    def agg_per_side(prefix: str, agg_func) -> list[Column]:
        return [agg_func(side).alias(f"{prefix}_{side}") for side in sides]

    combined = select_pm25(before, "before").unionByName(
        select_pm25(after, "after"), allowMissingColumns=True
    )
    station_totals = combined.groupBy("location_id", "measured_date").agg(
        *agg_per_side("n", F.count), *agg_per_side("total", F.sum)
    )
    return (
        with_city(station_totals, locations)
        .groupBy("measured_date", *CITY)
        .agg(
            *agg_per_side("readings", lambda side: F.sum(f"n_{side}")),
            *agg_per_side("avg", lambda side: round_half_up(F.expr(mean_sql(side)))),
            *agg_per_side("risk_score", lambda side: risk_score(mean_sql(side))),
        )
    )
