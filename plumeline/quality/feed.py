"""Audits of the message feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from plumeline.functions.json_text import member_types
from plumeline.ingest.messages import REGULAR_PAYLOAD
from plumeline.operators.lineage import with_column_once
from plumeline.schemas import RAW


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report each topic's top-level fields and JSON types, with counts and first and last times.

    Payloads matching ``REGULAR_PAYLOAD`` differ in shape only by which fields are null, so they
    are grouped by null pattern without parsing the JSON.
    """
    null_backrefs = ",".join(f"${group}" for group in range(1, len(RAW) + 1))
    shapes = (
        with_column_once(
            messages,
            "shape",
            F.regexp_replace("payload", REGULAR_PAYLOAD, null_backrefs),
        )
        .groupBy(
            "topic", "shape", (F.col("shape") != F.col("payload")).alias("regular")
        )
        .agg(
            F.count("*").alias("n"),
            F.min("sent_at").alias("first"),
            F.max("sent_at").alias("last"),
        )
    )
    members = F.when(F.col("regular"), _declared_types()).otherwise(
        member_types(F.col("shape"))
    )
    return (
        shapes.select("topic", "n", "first", "last", F.inline(members))
        .groupBy("topic", F.col("name").alias("field_name"), "json_type")
        .agg(
            F.sum("n").alias("messages"),
            F.min("first").alias("first_sent_at"),
            F.max("last").alias("last_sent_at"),
        )
        .withColumn("declared", F.col("field_name").isin(*RAW.names))
    )


def _declared_types() -> Column:
    members = []
    for index, field in enumerate(RAW):
        non_null_type = (
            "number" if isinstance(field.dataType, NumericType) else "string"
        )
        json_type = (
            f"if(split(shape, ',')[{index}] = 'null', 'null', '{non_null_type}')"
        )
        members.append(f"struct('{field.name}' AS name, {json_type} AS json_type)")
    return F.expr(f"array({', '.join(members)})")


def reconcile(published: DataFrame, raw: DataFrame) -> DataFrame:
    """Count the missing and surplus rows in the raw table for each published poll.

    Both sides are counted per poll, sensor and time in one aggregation, which avoids the fan-out
    that duplicates would cause in a join.
    """
    key = ("ingested_at", "sensor_id", "measured_at")
    topic_rows = published.select(*key, F.lit(True).alias("on_topic"))
    table_rows = raw.filter(F.isnotnull("value")).select(
        *key, F.lit(False).alias("on_topic")
    )
    counts = (
        topic_rows.unionByName(table_rows)
        .filter(F.isnotnull("ingested_at"))
        .groupBy(*key)
        .agg(
            F.count_if("on_topic").alias("sent"),
            F.count_if(~F.col("on_topic")).alias("loaded"),
        )
    )
    shortfall = F.col("sent") - F.col("loaded")
    polls = counts.groupBy("ingested_at").agg(
        F.sum("sent").alias("topic_rows"),
        F.sum("loaded").alias("table_rows"),
        F.sum(F.greatest(shortfall, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-shortfall, F.lit(0))).alias("surplus_rows"),
    )
    outcome = (
        F.when(F.col("table_rows") == 0, "not_loaded")
        .when(F.col("missing_rows") + F.col("surplus_rows") == 0, "match")
        .otherwise("differs")
    )
    return polls.filter(F.col("topic_rows") > 0).withColumn("outcome", outcome)
