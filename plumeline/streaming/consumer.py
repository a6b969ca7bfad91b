"""Message log consumers for raw ingestion, keyed corrections and feed health metrics."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.catalog import CORRECTIONS_TOPIC, READINGS_TOPIC
from plumeline.functions.clock import hour_start, utc_date
from plumeline.ingest.messages import (
    BAD_TYPE,
    MALFORMED,
    NO_VALUE,
    TOMBSTONE,
    dead_letters,
    decode_messages,
    is_broken,
    loadable_rows,
)
from plumeline.operators.keyed import get_partition_values
from plumeline.operators.lineage import cached
from plumeline.operators.upsert import upsert
from plumeline.schemas import MESSAGES, RAW
from plumeline.sources.topics import MessageLog
from plumeline.sources.warehouse import Batch, Warehouse
from plumeline.streaming.runner import Live, run_stream

_CORRECTED_COLUMNS = ("sensor_id", "parameter", "measured_at", "value", "unit")
_UNDATED_SHARDS = 64


def load_raw(
    log: MessageLog,
    warehouse: Warehouse,
    topic: str = READINGS_TOPIC,
    table_name: str = "raw_measurements",
    live: Live | None = None,
) -> DataFrame:
    """Append each reading on a topic to the raw table exactly once, and return the table.

    Undecodable payloads and their offsets go to the dead-letter table ``<table_name>_set_aside``.
    """
    append_readings(
        log.stream([topic]), warehouse, table_name, f"{table_name}/{topic}", live
    )
    return warehouse.read(table_name)


def append_readings(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    stream_name: str,
    live: Live | None = None,
    after_batch: Callable[[DataFrame, Batch], None] | None = None,
) -> None:
    """Stream messages into a raw table, calling ``after_batch`` with each decoded batch."""
    decoded_df = decode_messages(stream_df)
    decoded_df = decoded_df.withColumn(
        "payload", F.when(is_broken(), F.col("payload"))
    ).drop("irregular")
    raw_table = warehouse.table(table_name).create_if_missing(RAW)
    dead_letter_table = warehouse.table(f"{table_name}_set_aside")
    dead_letter_table.create_if_missing(dead_letters(decoded_df).schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            raw_table.append(loadable_rows(batch_df), batch)
            dead_letter_table.append(dead_letters(batch_df.filter(is_broken())), batch)
            if after_batch:
                after_batch(batch_df, batch)

    run_stream(decoded_df, process_batch, warehouse.checkpoint(stream_name), live)


def apply_corrections(
    log: MessageLog,
    warehouse: Warehouse,
    topic: str = CORRECTIONS_TOPIC,
    table_name: str = "corrections",
    live: Live | None = None,
) -> DataFrame:
    """Upsert the latest message per key from a topic into a table, and return its active rows.

    A tombstone soft-deletes its key's row. The delete marker retains the offset, so an older
    message that arrives out of order cannot restore the row. Keyless and invalid messages go to
    the dead-letter table ``<table_name>_set_aside``.
    """
    is_valid = F.isnotnull("msg_key") & ~is_broken()

    def extract_changes(messages_df: DataFrame) -> DataFrame:
        is_deleted = F.col("reason").eqNullSafe(TOMBSTONE).alias("deleted")
        shard = _shard(F.col("msg_key")).alias("shard")
        metadata_cols = ("msg_key", "msg_offset", "partition_id")
        return messages_df.filter(is_valid).select(
            *metadata_cols, *_CORRECTED_COLUMNS, is_deleted, shard
        )

    decoded_df = decode_messages(log.stream([topic]))
    target_table = warehouse.table(table_name, "shard").create_if_missing(
        extract_changes(decoded_df).schema
    )
    dead_letter_table = warehouse.table(f"{table_name}_set_aside")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        reason = (
            F.when(is_broken(), F.col("reason")).otherwise("no_key").alias("reason")
        )
        latest_first = [F.desc("msg_offset"), F.desc("partition_id")]
        with cached(batch_df):
            upsert(
                target_table,
                extract_changes(batch_df),
                ["msg_key"],
                latest_first,
                batch,
            )
            dead_letter_table.append(
                batch_df.filter(~is_valid).select(*MESSAGES.names, reason), batch
            )

    run_stream(
        decoded_df, process_batch, warehouse.checkpoint(f"{table_name}/{topic}"), live
    )
    return (
        target_table.read()
        .filter(~F.col("deleted"))
        .select("msg_key", "msg_offset", *_CORRECTED_COLUMNS)
    )


def track_feed_health(
    log: MessageLog, warehouse: Warehouse, live: Live | None = None
) -> DataFrame:
    """Maintain hourly counts of valid and invalid messages per topic.

    Each batch is added to the stored counts for the days it covers, so late messages are counted
    and no state is held in memory between batches.
    """
    reason = F.col("reason")
    reason_by_metric = {
        "good": None,
        "tombstones": TOMBSTONE,
        "malformed": MALFORMED,
        "bad_type": BAD_TYPE,
        "no_value": NO_VALUE,
    }
    group_cols = ("topic", "hour_start", "day")
    metrics_df = decode_messages(log.stream()).select(
        "topic",
        hour_start("sent_at").alias("hour_start"),
        utc_date("sent_at").alias("day"),
        F.lit(1).cast("long").alias("messages"),
        *(
            reason.eqNullSafe(code).cast("long").alias(name)
            for name, code in reason_by_metric.items()
        ),
        F.zeroifnull(F.octet_length("payload")).cast("long").alias("payload_bytes"),
    )
    table = warehouse.table("feed_health", "day").create_if_missing(metrics_df.schema)

    def sum_metrics(df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in df.columns if name not in group_cols
        )
        return df.groupBy(*group_cols).agg(*sum_exprs)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(sum_metrics(batch_df)) as counts_df:
            days = get_partition_values(counts_df, "day")
            table.overwrite_partitions(
                sum_metrics(table.read(days).union(counts_df)), days, batch
            )

    run_stream(metrics_df, process_batch, warehouse.checkpoint("feed_health"), live)
    return table.read().drop("day")


def _shard(key: Column) -> Column:
    """Return the epoch day of the date in a key, falling back to a hash bucket.

    Most corrections apply to recent readings, so a batch rewrites few shards.
    """
    day = F.regexp_extract(key, r"\d{4}-\d\d-\d\d", 0).try_cast("date")
    return F.coalesce(F.unix_date(day), F.pmod(F.hash(key), F.lit(_UNDATED_SHARDS)))
