"""Plain Parquet tables with fault-tolerant, idempotent appends and overwrites.

A table is an ordinary directory that any tool can read, with one copy of each current row::

    <table>/[<partition>=<value>/]part-*.parquet
    table-state/<table>/

Spark writes to a staging directory first, so a failed job leaves the table unchanged and a job can
read the data it overwrites. The write is then committed to the table state and moved into place;
if the job is interrupted in between, the next one completes the move. The state also records each
writer's last batch, which makes a replayed batch a no-op. State size grows with the number of
partitions, not the number of writes.

Overwritten files are deleted if the current run wrote them. Files from earlier runs are archived
under ``table-state/<table>/replaced``. Concurrent writes to a table are not supported.
"""

import json
import uuid
from collections.abc import Iterable, Mapping
from contextlib import nullcontext, suppress
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumeline.functions.clock import to_epoch_day, today
from plumeline.operators.keyed import Partition, filter_partitions
from plumeline.operators.sizing import tune_for_input
from plumeline.sources.files import Folder, OwnFolder, create_scratch_folder

# Appends without a partition column are partitioned by append date. The hyphen avoids name clashes.
_APPEND_DATE_PARTITION = "appended-on"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MIN_REDUCERS = 64
_SMALL_FILE_BYTES = 8 << 20
_THIS_RUN = uuid.uuid4().hex

# Hex keys dominate the size of a readings table. Unlike the default codec, zstd halves their size.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


class Batch(NamedTuple):
    """Identifier of a batch that must be applied exactly once. Numbers increase per writer."""

    writer: str
    number: int


@dataclass(frozen=True)
class _TableState:
    """Persisted table metadata. Folders are partition directories, or "" if unpartitioned.

    ``folders`` maps each folder to the run that wrote all its files, and ``changed`` to the version
    that last modified or emptied it. ``staged`` and ``retired`` describe a pending move.
    """

    serial: int = 0
    version: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: dict[str, str | None] = field(default_factory=dict)
    changed: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    staged: str | None = None
    retired: list[str] = field(default_factory=list)

    def has_applied(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.writer, -1) >= batch.number

    def folders_of(self, partitions: Iterable[Partition]) -> list[str]:
        requested = set(partitions)
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in requested
        ]


class Table:
    """A Parquet table, optionally partitioned by a date or integer column.

    Partition values are integers, with dates converted by ``to_epoch_day``. ``generated`` columns
    are derived from other columns and computed only at write time.
    """

    def __init__(
        self,
        warehouse: "Warehouse",
        name: str,
        partition_by: str | None = None,
        generated: Mapping[str, Column] | None = None,
    ):
        self.spark = warehouse.spark
        self.name = name
        self.path = f"{warehouse.path}/{name}"
        self.partition_by = partition_by
        self._generated = dict(generated or {})
        self._data = warehouse.folder.child(name)
        self._side = warehouse.folder.child(f"table-state/{name}")

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        return self._state().version

    def has_applied(self, batch: Batch | None) -> bool:
        return batch is not None and self._state().has_applied(batch)

    def progress(self) -> Batch:
        """Return the current version as a ``Batch`` for downstream tables to record."""
        return Batch(self.name, self.version())

    def changed_for(self, downstream: "Table") -> set[Partition]:
        """Return the partitions changed since ``downstream`` last recorded ``progress``."""
        last_version = downstream._state().batches.get(self.name, 0)
        changed = self._existing().changed
        return {
            _parse_partition_value(folder)
            for folder, version in changed.items()
            if version > last_version
        }

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return set(map(_parse_partition_value, self._existing().folders))

    def create_if_missing(self, schema: StructType) -> "Table":
        if not self._writable().version:
            self._commit(
                _TableState(0, 1, schema.toNullable().jsonValue(), self.partition_by)
            )
        return self

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read all or the given partitions. The result is valid until they are overwritten."""
        state = self._existing()
        folders = state.folders if partitions is None else state.folders_of(partitions)
        return self._read(state, list(folders))

    def file_pattern(self) -> str:
        """Return a glob for streaming reads that matches only committed files."""
        self._existing()
        return f"{self.path}/{{*,*/*}}.parquet"

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows. New columns are added to the schema and are null for existing rows."""
        state = self._writable()
        if not state.folders:
            state = replace(
                state,
                partition_by=self.partition_by
                or state.partition_by
                or _APPEND_DATE_PARTITION,
            )
        self._write(state, df, [], batch)

    def overwrite(
        self, df: DataFrame, batch: Batch | None = None, gather: bool = True
    ) -> None:
        """Overwrite the table's data and schema.

        Pass ``gather=False`` to skip the shuffle if ``df`` is already clustered by partition.
        """
        state = replace(self._writable(), schema=None, partition_by=self.partition_by)
        state = state if batch else replace(state, batches={})
        self._write(state, df, list(state.folders), batch, gather)

    def overwrite_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Partition],
        batch: Batch | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the given partitions, dropping those that have no rows in ``df``."""
        state = self._writable()
        partitions = set(partitions)
        if partitions or not state.version:
            state = replace(state, partition_by=state.partition_by or self.partition_by)
            df = filter_partitions(df, state.partition_by, partitions)
            self._write(state, df, state.folders_of(partitions), batch, gather)
        elif batch and not state.has_applied(batch):
            self._commit(replace(state, batches=state.batches | dict([batch])))

    def compact(self) -> None:
        """Compact partitions that have accumulated many small files, one partition at a time."""
        for folder in filter(None, self._writable().folders):
            partition_dir = self._data.child(folder)
            if (
                len(partition_dir.names("*.parquet"))
                > 1 + partition_dir.size() // _SMALL_FILE_BYTES
            ):
                state = self._existing()
                df = self._read(state, [folder]).hint("rebalance")
                self._write(state, df, [folder], None, False, folder.partition("=")[2])

    def unused_folders(self) -> list[str]:
        """List archived and orphaned staging folders of earlier runs. No job reads or deletes them."""
        orphaned = set(self._side.names("staged-*")) - {self._state().staged}
        archived = (f"replaced/{version}" for version in self._side.names("replaced/*"))
        return [self._side.child(name).path for name in (*archived, *sorted(orphaned))]

    def _read(self, state: _TableState, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        folders_by_root = {self._data: folders}
        if state.staged:
            staging_dir = self._side.child(state.staged)
            archive_dir = self._aside(state)
            outdated = {name for name in state.retired if not archive_dir.exists(name)}
            folders_by_root[self._data] = list(
                filter(self._data.exists, set(folders) - outdated)
            )
            folders_by_root[staging_dir] = list(filter(staging_dir.exists, folders))

        def read_folders(root: str, names: list[str]) -> DataFrame:
            reader = self.spark.read.schema(schema).option("basePath", root)
            return reader.parquet(*(f"{root}/{name}" for name in names)).to(schema)

        dfs = [
            read_folders(root.path, names)
            for root, names in folders_by_root.items()
            if names
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_empty_dataframe(self.spark, schema)
        )

    def _write(
        self,
        state: _TableState,
        df: DataFrame,
        replaced_folders: list[str],
        batch: Batch | None,
        gather: bool = True,
        append_date: str | None = None,
    ) -> None:
        if state.has_applied(batch):
            return
        schema = df.schema.toNullable()
        if state.schema:
            schema = _merge_schemas(StructType.fromJson(state.schema), schema)
        if state.partition_by == _APPEND_DATE_PARTITION:
            df = df.withColumn(
                _APPEND_DATE_PARTITION, F.lit(append_date or today().isoformat())
            )
        elif state.partition_by and gather:
            df = _rebalance_for_write(df, state.partition_by)
        uses_input_partitioning = not gather and append_date is None
        staging_dir = self._side.new_child("staged-")
        try:
            writer = df.withColumns(self._generated).write.options(**_COMPRESSION)
            with tune_for_input(df) if uses_input_partitioning else nullcontext():
                writer.parquet(staging_dir.path, None, state.partition_by)
        except Exception:
            staging_dir.remove()
            raise

        written_folders = (
            self._side.names(f"{staging_dir.name}/*=*") if state.partition_by else [""]
        )
        retained = {
            name: run_id
            for name, run_id in state.folders.items()
            if name not in replaced_folders
        }
        multi_run_folders = {
            name: None
            for name in written_folders
            if retained.get(name, _THIS_RUN) != _THIS_RUN
        }
        new_state = replace(
            state,
            version=state.version + 1,
            schema=schema.jsonValue(),
            folders=retained
            | dict.fromkeys(written_folders, _THIS_RUN)
            | multi_run_folders,
            changed=state.changed
            | dict.fromkeys([*replaced_folders, *written_folders], state.version + 1),
            batches=state.batches | dict([batch] if batch else []),
            staged=staging_dir.name,
            retired=replaced_folders,
        )
        self._move_into_place(self._commit(new_state))
        staging_dir.remove()
        deletable = [
            name for name in replaced_folders if state.folders[name] == _THIS_RUN
        ]
        for name in [""] if deletable and deletable == replaced_folders else deletable:
            OwnFolder(self._aside(new_state), name).remove()

    def _move_into_place(self, state: _TableState) -> _TableState:
        archive_dir = self._aside(state)
        for name in state.retired:
            if not archive_dir.exists(name):
                self._data.child(name).move_into(archive_dir.child(name))
        self._side.child(state.staged).move_into(self._data)
        return self._commit(replace(state, staged=None, retired=[]))

    def _aside(self, state: _TableState) -> Folder:
        return self._side.child(
            f"replaced/{state.version}{state.staged.removeprefix('staged')}"
        )

    def _writable(self) -> _TableState:
        state = self._state()
        if not state.version and self._data.names("*"):
            raise FileExistsError(
                f"{self.path} holds files that are not a table of this warehouse"
            )
        return self._move_into_place(state) if state.staged else state

    def _existing(self) -> _TableState:
        if not (state := self._state()).version:
            raise FileNotFoundError(f"no table at {self.path}")
        return state

    def _state(self) -> _TableState:
        """Load the latest state. Commits alternate between two files to survive a partial write."""
        states = [_TableState()]
        for slot in (0, 1):
            with suppress(json.JSONDecodeError):
                states.append(
                    _TableState(
                        **json.loads(self._side.read_text(f"state-{slot}.json"))
                    )
                )
        return max(states, key=lambda state: state.serial)

    def _commit(self, state: _TableState) -> _TableState:
        state = replace(state, serial=state.serial + 1)
        self._side.write_text(
            f"state-{state.serial % 2}.json", json.dumps(asdict(state))
        )
        return state


class Warehouse:
    """A directory of tables and the checkpoints of the streams that write to them.

    If no path is given, a temporary directory is created in the cluster's shared scratch space and
    deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        if not path:
            scratch_dir = create_scratch_folder(spark, "warehouse")
            scratch_dir.remove_at_exit()
            path = scratch_dir.path
        self.spark = spark
        self.path = path
        self.folder = Folder(spark, path)

    def table(
        self,
        name: str,
        partition_by: str | None = None,
        generated: Mapping[str, Column] | None = None,
    ) -> Table:
        return Table(self, name, partition_by, generated)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name, partition_by)
        table.overwrite(df)
        return table.read()

    def table_names(self) -> list[str]:
        return [
            name
            for name in self.folder.names("table-state/*")
            if self.table(name).exists()
        ]

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.path}/stream-checkpoints/{stream_name}"


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def _rebalance_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance by the partition column to reduce the file count and split skewed partitions.

    A few dates hash unevenly across a few reducers, so use enough for Spark to coalesce evenly.
    On a large cluster, each date is also bucketed by sensor. Each file then holds complete sensor
    days, which downstream partial aggregation reduces before the shuffle.
    """
    num_reducers = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_REDUCERS
    )
    num_buckets = num_reducers // _MIN_REDUCERS
    if num_buckets == 1 or "sensor_id" not in df.columns:
        return df.hint("rebalance", num_reducers, partition_by)
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(F.xxhash64("sensor_id"), F.lit(num_buckets))
    )
    return bucketed_df.hint("rebalance", num_reducers, partition_by, "_bucket").drop(
        "_bucket"
    )


def _parse_partition_value(folder: str) -> Partition:
    if not folder:
        raise ValueError("the table is not partitioned")
    value = folder.partition("=")[2]
    if value == _NULL_PARTITION:
        return None
    return to_epoch_day(value) if "-" in value[1:] else int(value)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    for column in incoming:
        if (
            column.name in existing.names
            and column.dataType != existing[column.name].dataType
        ):
            raise TypeError(
                f"column {column.name} is stored as {existing[column.name].dataType}"
            )
    return StructType(
        [*existing, *(c for c in incoming if c.name not in existing.names)]
    )
