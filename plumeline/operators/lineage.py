"""Materialization and caching helpers that avoid recomputation and tolerate executor loss."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.session import setting
from plumeline.sources.files import OwnFolder, create_scratch_folder

Store = Callable[[DataFrame], DataFrame]

# Broadcast limit for tables with one or two numeric columns: about 100 MB.
MAX_BROADCAST_ROWS = 2_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to shared scratch space that is cleared when the application exits.

    Uses Parquet instead of ``checkpoint()`` to give downstream joins accurate size statistics.
    A checkpoint inherits size estimates, which grow without bound in loops.
    """
    folder = create_scratch_folder(rows.sparkSession, "step")
    materialized = _materialize_to_parquet(rows, folder)
    folder.remove_at_exit()
    return materialized


@contextmanager
def temporary_steps() -> Iterator[Store]:
    """Yield a ``materialize`` function whose results are valid only inside the ``with`` block.

    Each step's shuffle files are deleted once it is written, and its output when the block exits.
    A long job therefore needs shuffle space only for its largest step, not for all steps combined.
    """
    with ExitStack() as cleanup:

        def materialize_step(rows: DataFrame) -> DataFrame:
            folder = create_scratch_folder(rows.sparkSession, "step")
            cleanup.callback(folder.remove)
            with setting(rows.sparkSession, _SHUFFLE_CLEANUP, "true"):
                return _materialize_to_parquet(rows, folder)

        yield materialize_step


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count materialized numeric keys and add a broadcast hint if they are within the row limit."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_column_once(rows: DataFrame, output_col: str, expression: Column) -> DataFrame:
    """Like ``withColumn``, but downstream filters reuse the column instead of recomputing it.

    The optimizer inlines a projected expression into every filter on it, however expensive it is.
    It does not inline generators, so the column is produced by exploding a single-element array.
    """
    return rows.withColumn(output_col, F.explode(F.array(expression)))


def _materialize_to_parquet(rows: DataFrame, folder: OwnFolder) -> DataFrame:
    rows.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        folder.path, compression="zstd"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
