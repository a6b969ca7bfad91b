"""A config-driven sink that writes one table per topic, with schema evolution for new fields."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.ingest.messages import (
    TOMBSTONE,
    dead_letters,
    decode_messages,
    further_fields,
    is_broken,
)
from plumeline.operators.concurrent import run_all
from plumeline.operators.keyed import top_n_per_key
from plumeline.operators.lineage import cached
from plumeline.schemas import RAW
from plumeline.sources.topics import open_log
from plumeline.sources.warehouse import Batch, Warehouse, create_empty_dataframe
from plumeline.streaming.runner import Live, run_stream

# The hyphen prevents a collision with any topic's table name.
ERROR_TABLE = "sink-errors"

_DESCRIPTION_SCHEMA = "table_name string, column_name string, column_type string, table_rows long, filled_rows long"

logger = logging.getLogger(__name__)


class SinkError(RuntimeError):
    """Raised when a batch contains data that the sink configuration does not allow."""


@dataclass(frozen=True)
class SinkConfig:
    """Source, target, schema evolution and error handling settings for the sink.

    :param source: address of the message log, see ``open_log``
    :param target: warehouse directory for the tables
    :param topics: topics to read; all if empty
    :param batch_size: maximum number of messages (Kafka) or files (directory) per batch
    :param auto_create_tables: create missing tables instead of failing
    :param allow_new_fields: add columns for new fields instead of failing
    :param tolerate_errors: log invalid messages and continue instead of failing
    :param log_payloads: include the payloads of invalid messages in the error table
    :param max_added_columns: fail if arbitrary field names would add more columns than this to a table
    :param client_options: additional Kafka client settings, such as ``security.protocol``
    """

    source: str
    target: str
    topics: Sequence[str] = ()
    batch_size: int | None = None
    auto_create_tables: bool = True
    allow_new_fields: bool = True
    tolerate_errors: bool = True
    log_payloads: bool = True
    max_added_columns: int = 10_000
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_json(cls, text: str) -> "SinkConfig":
        return cls(**json.loads(text))


def run_sink(
    spark: SparkSession, config: SinkConfig, live: Live | None = None
) -> Warehouse:
    """Append each message to its topic's table exactly once. Tombstones are ignored.

    Added columns are strings (JSON for arrays and objects), so a field's type can change freely.
    """
    warehouse = Warehouse(spark, config.target)
    payload = F.col("payload")
    log = open_log(spark, config.source, config.batch_size, config.client_options)
    decoded_df = (
        decode_messages(log.stream(config.topics))
        .filter(~F.col("reason").eqNullSafe(TOMBSTONE))
        .withColumn("table_name", F.regexp_replace("topic", "[^A-Za-z0-9]", "_"))
        .withColumn("further", F.when(~is_broken(), further_fields()))
        .withColumn(
            "payload", F.when(is_broken() & F.lit(config.log_payloads), payload)
        )
        .drop("irregular")
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            _log_errors(
                dead_letters(batch_df.filter(is_broken())), warehouse, config, batch
            )
            _append_rows(batch_df.filter(~is_broken()), warehouse, config, batch)

    run_stream(decoded_df, process_batch, warehouse.checkpoint("sink"), live)
    return warehouse


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the data type, row count and non-null count for each column of each topic table."""

    def describe_table(name: str) -> DataFrame:
        df = warehouse.read(name)
        stats_sql = ", ".join(
            f"struct('{name}', '{column}', '{dtype}', count(*), count(`{column}`))"
            for column, dtype in df.dtypes
        )
        return df.selectExpr(f"array({stats_sql}) AS columns").select(
            F.inline("columns")
        )

    stats_dfs = (
        describe_table(name) for name in warehouse.table_names() if name != ERROR_TABLE
    )
    return reduce(
        DataFrame.union,
        stats_dfs,
        create_empty_dataframe(warehouse.spark, _DESCRIPTION_SCHEMA),
    )


def _log_errors(
    errors_df: DataFrame, warehouse: Warehouse, config: SinkConfig, batch: Batch
) -> None:
    error_count = errors_df.count()
    if not error_count:
        return
    warehouse.table(ERROR_TABLE).append(errors_df, batch)
    error_message = (
        f"batch {batch.number}: {error_count} broken messages, see table {ERROR_TABLE}"
    )
    if not config.tolerate_errors:
        raise SinkError(error_message)
    logger.warning(error_message)


def _append_rows(
    df: DataFrame, warehouse: Warehouse, config: SinkConfig, batch: Batch
) -> None:
    def append_to_table(name: str, extra_fields: list[str]) -> None:
        table = warehouse.table(name)
        if not (config.auto_create_tables or table.exists()):
            raise SinkError(f"table {name} does not exist")
        table.create_if_missing(RAW)
        existing_extra_cols = set(table.read().columns) - set(RAW.names)
        if not config.allow_new_fields and (
            new_fields := set(extra_fields) - existing_extra_cols
        ):
            raise SinkError(f"table {name} has no columns {sorted(new_fields)}")
        if len(existing_extra_cols.union(extra_fields)) > config.max_added_columns:
            raise SinkError(
                f"table {name} would gain over {config.max_added_columns} columns"
            )
        extra_exprs = (
            f"further['{column}'] AS `{column}`" for column in sorted(extra_fields)
        )
        table.append(
            df.filter(F.col("table_name") == name).selectExpr(*RAW.names, *extra_exprs),
            batch,
        )

    fields_df = df.select(
        "table_name", F.explode_outer(F.map_keys("further")).alias("field")
    )
    # Collecting one field name beyond the per-table limit is enough to reject the batch.
    collect_limit = config.max_added_columns + 1
    capped_df = top_n_per_key(
        fields_df.distinct(), ["table_name"], [F.desc("field")], collect_limit, "place"
    )
    table_fields = (
        capped_df.groupBy("table_name").agg(F.collect_list("field")).collect()
    )
    run_all(
        warehouse.spark,
        *(
            partial(append_to_table, name, extra_fields)
            for name, extra_fields in table_fields
        ),
    )
