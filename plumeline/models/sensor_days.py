"""Deduplication of large delivery tables, shuffling by sensor and day instead of by row.

Most columns of a delivery are station and sensor metadata. A pack is a row that stores this
metadata once, with arrays of one day's timestamps and values. Duplicates are removed during
packing, and again after the shuffle co-locates the packs of each sensor and day. Individual
deliveries are therefore never shuffled or sorted on disk.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from plumeline.functions.clock import utc_date
from plumeline.operators.sizing import task_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PACKED_COLUMNS = ("measured_at", "ingested_at", "value")

# Packs with the same key may contain duplicates. All three columns are null if parameter is null.
_GROUP_KEY = ("_day", "_sensor", "parameter")

# Number of deliveries that a task packs at a time.
_CHUNK_ROWS = 200_000

# Each day gets one bucket per this many tasks, which limits the number of output files per day.
_TASKS_PER_BUCKET = 8

# Sensors are bucketed in ranges of 4096 ids. One day of a full range fills only part of a task.
_RANGE_BITS = 12


def range_bucket(sensor_col: str, num_buckets: int) -> Column:
    """Bucket sensors by id range, keeping adjacent ids together.

    Adjacent sensors compress well together. Hashing the full id would separate more of them as
    the bucket count grows, increasing the bytes per row in larger tables.
    """
    return F.pmod(F.xxhash64(F.shiftright(sensor_col, _RANGE_BITS)), F.lit(num_buckets))


def deduplicate_and_pack(deliveries: DataFrame, ties: Sequence[str]) -> DataFrame:
    """Deduplicate valid deliveries and return them as packs, sorted by date within partitions.

    Prefers the latest ingestion time, then the greatest value, then the smallest key and ``ties``.
    """
    packs = pack_within_partitions(deliveries, ties)
    num_partitions = task_count(deliveries)
    bucket = range_bucket("_sensor", 1 + num_partitions // _TASKS_PER_BUCKET)
    sorted_packs = packs.repartition(
        num_partitions, "_day", bucket
    ).sortWithinPartitions(*_GROUP_KEY)
    return sorted_packs.mapInArrow(
        partial(_merge_sorted_batches, ties=ties), packs.schema
    ).drop("_day", "_sensor")


def pack_within_partitions(deliveries: DataFrame, ties: Sequence[str]) -> DataFrame:
    """Pack and deduplicate deliveries within each chunk of a partition, without a shuffle."""
    has_parameter = F.isnotnull("parameter")
    keyed = deliveries.withColumns(
        {
            "_day": F.when(has_parameter, F.unix_date(utc_date("measured_at"))),
            "_sensor": F.when(has_parameter, F.col("sensor_id")),
        }
    )
    shared = [name for name in keyed.columns if name not in _PACKED_COLUMNS]
    schema = keyed.select(
        *shared, *(F.array(name).alias(name) for name in _PACKED_COLUMNS)
    ).schema
    return keyed.mapInArrow(
        partial(_pack_batches, shared=shared, ties=ties), schema.toNullable()
    )


def is_packed(df: DataFrame) -> bool:
    return "value" in df.columns and isinstance(df.schema["value"].dataType, ArrayType)


def unpack_deliveries(packs: DataFrame) -> DataFrame:
    """Explode packs into one row per delivery."""
    return packs.select(
        *packs.drop(*_PACKED_COLUMNS).columns, F.inline(F.arrays_zip(*_PACKED_COLUMNS))
    )


def _pack_batches(
    batches: Iterator[pa.RecordBatch], shared: list[str], ties: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    list_columns = {f"{name}_list": name for name in _PACKED_COLUMNS}
    for chunk in _chunk_batches(batches):
        packs = chunk.group_by(shared, use_threads=False).aggregate(
            [(n, "list") for n in _PACKED_COLUMNS]
        )
        yield from _deduplicate_packs(
            packs.select([*shared, *list_columns]).rename_columns(list_columns), ties
        )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _merge_sorted_batches(
    batches: Iterator[pa.RecordBatch], ties: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate sorted packs, buffering the last group as it may continue in the next batch."""
    pending = []
    for batch in filter(len, batches):
        packs = pa.Table.from_batches([*pending, batch])
        last_group_start = np.flatnonzero(_is_group_start(packs.select(_GROUP_KEY)))[-1]
        if last_group_start:
            yield from _deduplicate_packs(packs.slice(0, last_group_start), ties)
        pending = _deduplicate_packs(packs.slice(last_group_start), ties)
    yield from pending


def _deduplicate_packs(packs: pa.Table, ties: Sequence[str]) -> list[pa.RecordBatch]:
    """Remove superseded deliveries from the packs. Sorts are stable and put nulls last."""
    packs = packs.sort_by([(name, "ascending") for name in (*_GROUP_KEY, *ties)])
    flattened = {
        name: packs[name].combine_chunks().flatten() for name in _PACKED_COLUMNS
    }
    pack_indices = np.repeat(
        np.arange(len(packs)), pc.list_value_length(packs["value"]).to_numpy()
    )
    timestamps = flattened["measured_at"].cast(pa.int64()).to_numpy()
    candidates = pa.table(
        {
            "rivals": np.cumsum(_is_group_start(packs.select(_GROUP_KEY)))[
                pack_indices
            ],
            "reading": timestamps
            * packs["parameter"].is_valid().to_numpy()[pack_indices],
            "ingested_at": flattened["ingested_at"],
            "value": flattened["value"],
            "sensor_id": packs["sensor_id"].to_numpy()[pack_indices],
            "time": timestamps,
        }
    )
    sort_keys = [
        (name, "descending" if name in flattened else "ascending")
        for name in candidates.column_names
    ]
    order = pc.sort_indices(candidates, sort_keys).to_numpy()
    latest_indices = order[
        _is_group_start(candidates.select(["rivals", "reading"]).take(order))
    ]
    latest_indices = latest_indices[
        np.argsort(pack_indices[latest_indices], kind="stable")
    ]
    retained_pack_indices, starts = np.unique(
        pack_indices[latest_indices], return_index=True
    )
    offsets = pa.array(np.append(starts, len(latest_indices)), pa.int32())
    list_columns = [
        pa.ListArray.from_arrays(offsets, flattened[name].take(latest_indices))
        for name in _PACKED_COLUMNS
    ]
    shared_columns = (
        packs.drop_columns(_PACKED_COLUMNS).take(retained_pack_indices).columns
    )
    return pa.table([*shared_columns, *list_columns], schema=packs.schema).to_batches()


def _is_group_start(table: pa.Table) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row, using null-safe comparison."""
    is_start = np.arange(len(table)) == 0
    for column in table.columns:
        current, previous = column[1:], column[:-1]
        one_is_null = pc.xor(current.is_null(), previous.is_null())
        is_start[1:] |= (
            pc.coalesce(pc.not_equal(current, previous), one_is_null)
            .to_numpy()
            .astype(bool)
        )
    return is_start
