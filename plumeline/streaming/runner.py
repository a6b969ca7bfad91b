"""Micro-batch stream execution with exactly-once semantics across restarts."""

import threading
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from plumeline.operators.sizing import limit_scan_size
from plumeline.sources.warehouse import Batch


@dataclass(frozen=True)
class Live:
    """Options for running a stream with trigger interval ``every`` until ``stop`` is set."""

    every: str = "1 minute"
    stop: threading.Event = field(default_factory=threading.Event)


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Batch], None],
    checkpoint_path: str,
    live: Live | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch, and return once all available input is processed.

    Spark replays the last batch after an interruption. ``process_batch`` passes the ``Batch`` to
    its tables, which skip batches they have already applied. Batch IDs are scoped to a checkpoint,
    so the checkpoint's query ID identifies the writer.
    """
    sc = stream_df.sparkSession.sparkContext

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            batch_df, Batch(sc.getLocalProperty("sql.streaming.queryId"), batch_id)
        )

    writer = stream_df.writeStream.foreachBatch(dispatch_batch)
    writer = writer.option("checkpointLocation", checkpoint_path)
    # Batches are split into tasks before ``process_batch`` runs, and a backlog can be of any size.
    with limit_scan_size(stream_df.sparkSession):
        if live is not None:
            query = writer.trigger(processingTime=live.every).start()
            try:
                while not (live.stop.is_set() or query.awaitTermination(1)):
                    continue
            finally:
                query.stop()
        # After a live run, this drains any input that arrived since the last batch.
        writer.trigger(availableNow=True).start().awaitTermination()
