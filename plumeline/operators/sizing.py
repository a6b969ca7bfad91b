"""Partition sizing that keeps tasks within memory regardless of input size.

A reading takes about four bytes on disk and two hundred in a sort. Spark sizes partitions by file
size or uses a fixed partition count, so on large tables its tasks would spill every row.
"""

import threading
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from plumeline.session import setting

# On-disk input size that a single task can sort in memory.
TASK_BYTES = 4 << 20

# Inputs up to this size do not spill, so the simplest plan is the fastest.
BULK_BYTES = TASK_BYTES

_UNKNOWN_BYTES = 1 << 62

_SCAN_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
}

# Concurrent jobs share session settings, so overrides are reference-counted: the first context to
# enter applies them, and the last to exit restores the original values.
_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_overrides: dict[tuple[SparkSession, str], ExitStack] = defaultdict(ExitStack)


def estimate_input_bytes(df: DataFrame) -> int:
    """Sum the known source sizes of ``df`` from plan statistics, without running a job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def is_bulk(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is too large for one task to sort in memory."""
    return estimate_input_bytes(df) > BULK_BYTES


def task_count(df: DataFrame) -> int:
    """Return the number of tasks needed for the input size of ``df``, at least one per core."""
    return max(
        estimate_input_bytes(df) // TASK_BYTES,
        df.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_if_bulk(df: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition bulk input by a coarse key, for windows and aggregations whose keys include it.

    Adjacent rows stay together, so they compress several times better than with a fine-grained key.
    """
    return df.repartition(task_count(df), *key) if is_bulk(df) else df


def tune_for_input(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily tune scan, shuffle and write settings to the input size if ``df`` is bulk."""
    return _shared_settings(df.sparkSession, _bulk_settings(df) if is_bulk(df) else {})


def limit_scan_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the scan partition size, for input whose size is not known yet."""
    return _shared_settings(spark, _SCAN_SETTINGS)


@contextmanager
def _shared_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    with _lock:
        for key, value in settings.items():
            if not _setting_ref_counts[spark, key]:
                _setting_overrides[spark, key].enter_context(setting(spark, key, value))
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in settings:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    _setting_overrides.pop((spark, key)).close()


def _bulk_settings(df: DataFrame) -> dict[str, str]:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(num_partitions, task_count(df))
    return {
        **_SCAN_SETTINGS,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        # Concurrent writers let a task skip sorting its rows by output partition.
        "spark.sql.maxConcurrentOutputFileWriters": "40",
        # Avoid reshuffling data that is already partitioned by a subset of the join keys.
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
    }
