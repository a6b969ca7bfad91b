"""Test warehouse tables: atomic writes, idempotent batch replay and file retention."""

from pathlib import Path
from unittest.mock import patch

import pytest

from plumeline.operators.lineage import materialize
from plumeline.sources.warehouse import Batch
from tests.rows import list_data_files, values
from tests.stops import run_with_failures


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.store("numbers", spark.range(3))
    original_files = list_data_files(warehouse.table("numbers").path)
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('broken')) AS id"
    )
    with pytest.raises(Exception, match="broken"):
        warehouse.store("numbers", failing_df)
    assert values(warehouse.read("numbers"), "id") == [0, 1, 2]
    assert list_data_files(warehouse.table("numbers").path) == original_files


def test_table_can_be_overwritten_from_itself(spark, warehouse):
    stored_df = warehouse.store("numbers", spark.range(3))
    assert values(warehouse.store("numbers", stored_df.filter("id > 0")), "id") == [
        1,
        2,
    ]


def test_append_is_idempotent_per_writer_and_batch(spark, warehouse):
    table = warehouse.table("numbers")
    for batch in (
        Batch("a", 0),
        Batch("a", 0),
        Batch("b", 0),
        Batch("a", 1),
        Batch("a", 0),
    ):
        table.append(spark.range(1), batch)
    assert table.read().count() == 3


def test_partition_overwrite_replaces_or_drops_only_listed_partitions(spark, warehouse):
    table = warehouse.table("numbers", "part")
    table.overwrite(spark.range(4).selectExpr("id", "nullif(id, 0) AS part"))
    table.overwrite_partitions(
        spark.range(1).selectExpr("9L AS id", "1L AS part"), [None, 1, 2]
    )
    assert values(table.read(), "part", "id") == [(1, 9), (3, 3)]
    assert values(table.read([3]), "id") == [3]


def test_high_parallelism_splits_partition_into_files_by_sensor(
    spark, warehouse, configure
):
    configure("spark.sql.shuffle.partitions", 256)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    input_df = spark.range(1000).selectExpr("id % 50 AS sensor_id", "1 AS part")
    stored_df = warehouse.store("readings", input_df, "part")
    assert stored_df.columns == input_df.columns and len(stored_df.inputFiles()) > 1
    assert (
        stored_df.selectExpr("sensor_id", "input_file_name()").distinct().count() == 50
    )


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(1))
    table.append(spark.range(1, 2).selectExpr("'new' AS note", "id"))
    assert values(table.read(), "id", "note") == [(0, None), (1, "new")]
    with pytest.raises(TypeError):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_rebuilds_leave_no_duplicates_and_delete_only_current_run_files(
    spark, warehouse, partition_by
):
    def rebuild(num_rows: int) -> None:
        warehouse.store(
            "numbers", spark.range(num_rows).selectExpr("*", "id AS part"), partition_by
        )

    with patch("plumeline.sources.warehouse._THIS_RUN", "an earlier run"):
        rebuild(3)
    previous_run_files = {file.name for file in list_data_files(warehouse.path)}
    for _ in range(3):
        rebuild(2)
    table = warehouse.table("numbers")
    assert values(spark.read.parquet(table.path), "id") == [0, 1]
    (retained_dir,) = table.unused_folders()
    assert {file.name for file in list_data_files(retained_dir)} == previous_run_files
    assert list_data_files(warehouse.path) == list_data_files(
        retained_dir
    ) | list_data_files(table.path)


def test_store_refuses_to_overwrite_unmanaged_directory(spark, warehouse):
    spark.range(3).write.parquet(f"{warehouse.path}/numbers")
    with pytest.raises(FileExistsError):
        warehouse.store("numbers", spark.range(1))


def test_write_interrupted_during_file_move_reads_consistently_and_recovers(
    spark, warehouse
):
    table = warehouse.table("numbers", "part")
    snapshots = []
    table.overwrite(spark.range(3).selectExpr("id", "id AS part"))

    def add_ten() -> None:
        snapshots.append(values(table.read(), "id"))
        updated_df = table.read().selectExpr("id + 10 AS id", "part")
        table.overwrite_partitions(updated_df, [0, 1], Batch("a", 0))

    run_with_failures(add_ten, at_write=1)
    assert snapshots == [[0, 1, 2], [0, 1, 2], [2, 10, 11]]
    assert values(spark.read.parquet(table.path), "id") == [2, 10, 11]


def test_state_size_stays_bounded_and_empty_appends_add_no_files(spark, warehouse):
    def get_state_size_bytes() -> int:
        return sum(file.stat().st_size for file in Path(warehouse.path).rglob("*.json"))

    table = warehouse.table("numbers")
    state_sizes = []
    for batch_id in range(12):
        table.append(spark.range(batch_id % 2, numPartitions=1), Batch("a", batch_id))
        state_sizes.append(get_state_size_bytes())
    assert len(list_data_files(warehouse.path)) == 6
    assert state_sizes[-1] < state_sizes[1] + 20


def test_truncated_state_file_is_ignored(spark, warehouse):
    warehouse.store("numbers", spark.range(2))
    latest_state_file = Path(warehouse.path, "table-state", "numbers", "state-0.json")
    latest_state_file.write_text(latest_state_file.read_text()[:30])
    warehouse.table("numbers").append(spark.range(2, 3))
    assert values(warehouse.read("numbers"), "id") == [0, 1, 2]


def test_compaction_preserves_rows_partitions_and_applied_batches(spark, warehouse):
    for batch_id in range(3):
        batch_df = spark.range(2).selectExpr(f"{batch_id} AS n", "id AS part")
        warehouse.table("numbers", "part").append(batch_df, Batch("a", batch_id))
    table = warehouse.table("numbers")
    table.compact()
    assert values(table.read([1]), "n") == [0, 1, 2]
    assert len(table.read().inputFiles()) == 2
    assert table.has_applied(Batch("a", 2))


def test_materialize_writes_to_checkpoint_directory(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)
