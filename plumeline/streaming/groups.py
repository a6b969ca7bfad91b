"""Consumer groups that load a topic independently, each with its own table and offsets."""

import re
from collections.abc import Mapping
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.catalog import READINGS_TOPIC
from plumeline.operators.lineage import materialize
from plumeline.sources.topics import MessageLog
from plumeline.sources.warehouse import Batch, Warehouse, create_empty_dataframe
from plumeline.streaming.consumer import append_readings
from plumeline.streaming.runner import Live

_POSITIONS_SCHEMA = "stream string, partition_id long, messages long, loaded_rows long, next_offset long"


class ConsumerGroup:
    """A named consumer that stores its tables under ``groups/<group_id>`` in a warehouse.

    A Spark stream cannot defer part of its input. Runs with different cutoffs therefore use
    separate streams, and each skips the offsets that the group's other streams have consumed.
    """

    def __init__(
        self,
        log: MessageLog,
        warehouse: Warehouse,
        group_id: str,
        topic: str = READINGS_TOPIC,
        table: str = "raw_measurements",
    ):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", group_id):
            raise ValueError(f"{group_id!r} cannot name a consumer group")
        self.log = log.for_group(group_id)
        self.topic = topic
        self.table = table
        self.warehouse = Warehouse(
            warehouse.spark, f"{warehouse.path}/groups/{group_id}"
        )
        self._positions = self.warehouse.table(f"{table}_positions/{topic}")
        self._positions.create_if_missing(
            create_empty_dataframe(warehouse.spark, _POSITIONS_SCHEMA).schema
        )

    def run(self, until: datetime | None = None, live: Live | None = None) -> DataFrame:
        """Consume each partition fully, or stop before its first message sent at or after ``until``.

        Returns one row per partition with this run's ``messages`` and ``loaded_rows`` counts, the
        group's ``next_offset``, and its consumer lag as ``lag_messages``.
        """
        run_name = (
            f"until-{until.astimezone(UTC):%Y%m%dT%H%M%S.%f}" if until else "to-the-end"
        )
        marker_path = f"stream-checkpoints/{self.table}/{self.topic}/running"
        if (interrupted_run := self.warehouse.folder.read_text(marker_path)) not in (
            "",
            run_name,
        ):
            raise RuntimeError(
                f"the run {interrupted_run} was stopped, and must be repeated first"
            )

        baseline_df = materialize(self._positions.read())
        offset = F.col("msg_offset")
        start_offsets_df = _aggregate_positions(
            baseline_df.filter(F.col("stream") != run_name), "partition_id"
        )
        out_of_range = offset < _lookup_partition_offset(
            start_offsets_df.select("partition_id", "next_offset")
        )
        if until:
            deferred_df = self.log.read([self.topic]).filter(F.col("sent_at") >= until)
            out_of_range |= offset >= _lookup_partition_offset(
                deferred_df.groupBy("partition_id").agg(F.min(offset))
            )
        messages_df = self.log.stream([self.topic]).filter(
            ~F.coalesce(out_of_range, F.lit(False))
        )

        def commit_offsets(decoded_df: DataFrame, batch: Batch) -> None:
            consumed_df = decoded_df.groupBy(F.lit(run_name), "partition_id").agg(
                F.count("*"), F.count_if(F.isnull("reason")), F.max(offset) + 1
            )
            positions_df = _aggregate_positions(
                self._positions.read().union(consumed_df), "stream", "partition_id"
            )
            self._positions.overwrite(positions_df, batch)

        self.warehouse.folder.write_text(marker_path, run_name)
        stream_name = f"{self.table}/{self.topic}/{run_name}"
        append_readings(
            messages_df, self.warehouse, self.table, stream_name, live, commit_offsets
        )
        self.warehouse.folder.write_text(marker_path, "")
        return materialize(self._progress_since(baseline_df))

    def _progress_since(self, baseline_df: DataFrame) -> DataFrame:
        count_cols = ("messages", "loaded_rows")
        negated_df = baseline_df.withColumns(
            {name: -F.col(name) for name in count_cols}
        )
        progress_df = _aggregate_positions(
            self._positions.read().union(negated_df), "partition_id"
        )
        next_offset = _lookup_partition_offset(
            progress_df.select("partition_id", "next_offset")
        )
        is_unconsumed = next_offset.isNull() | (F.col("msg_offset") >= next_offset)
        partition_lag = self.log.read([self.topic]).groupBy("partition_id")
        partition_lag = partition_lag.agg(
            F.count_if(is_unconsumed).alias("lag_messages")
        )
        return progress_df.join(partition_lag, "partition_id", "full").fillna(
            0, [*count_cols, "lag_messages"]
        )


def _aggregate_positions(positions_df: DataFrame, *group_cols: str) -> DataFrame:
    return positions_df.groupBy(*group_cols).agg(
        F.sum("messages").alias("messages"),
        F.sum("loaded_rows").alias("loaded_rows"),
        F.max("next_offset").alias("next_offset"),
    )


def _lookup_partition_offset(offsets_df: DataFrame) -> Column:
    """Look up the offset for a message's partition. ``offsets_df`` has one row per partition."""
    offset_by_partition: Mapping[int, int] = dict(offsets_df.collect())
    entries = (
        F.lit(value).cast("long")
        for value in chain.from_iterable(offset_by_partition.items())
    )
    return F.create_map(*entries).cast("map<long, long>")[F.col("partition_id")]
