"""End-to-end pipelines from source input to a mart. Safe to rerun after an interruption."""

from datetime import date

from pyspark.sql import DataFrame

from plumeline.catalog import CITY, READINGS_TOPIC
from plumeline.models.marts import filter_pm25
from plumeline.plans.build import STAR_MODELS, build_models
from plumeline.plans.publish import publish_polls
from plumeline.sources.inputs import Inputs
from plumeline.sources.topics import MessageLog
from plumeline.sources.warehouse import Warehouse
from plumeline.streaming.consumer import load_raw


def score_polls(
    inputs: Inputs, log: MessageLog, warehouse: Warehouse, topic: str = READINGS_TOPIC
) -> DataFrame:
    """Publish landed polls, load them, build the star schema, and return the daily health risk."""
    publish_polls(inputs, log, warehouse, topic)
    raw = load_raw(log, warehouse, topic)
    build_models(raw, warehouse, select=[*STAR_MODELS, "exposure_risk_score"])
    return filter_pm25(warehouse.read("agg_city_daily")).select(
        "measured_date",
        *CITY,
        "avg_value",
        "measurement_count",
        "risk_score",
        "risk_label"
    )


def rank_from_topic(
    log: MessageLog,
    warehouse: Warehouse,
    as_of: date | None = None,
    topic: str = READINGS_TOPIC,
) -> DataFrame:
    """Load new messages, rebuild the city ranking and its dependencies, and return the ranking."""
    build_models(
        load_raw(log, warehouse, topic), warehouse, as_of, select=["city_ranking"]
    )
    return warehouse.read("city_ranking")
