"""Tests for table writes, scratch storage and record delivery."""

import time
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from spreadscan.sinks.delivery import (
    DeliveryPolicy,
    FolderDestination,
    KinesisDestination,
    deliver_records,
)
from spreadscan.sinks.table import TableSpec
from spreadscan.workspace import Folder, materialize, scratch_scope
from tests.support import list_data_files, frame, collect_sorted_rows

SPEC = TableSpec(
    "things", "id int, value string, day int", key=("id",), partition_by=("day",)
)
ROWS = [(1, "a", 1), (2, "b", 1), (3, "c", 2), (4, "d", 3)]
MESSAGES_SCHEMA = "record_id bigint, partition_key string, data string"


@pytest.fixture
def table(spark, output):
    sample_table = SPEC.at(spark, output)
    assert sample_table.is_new() and sample_table.read().isEmpty()
    sample_table.seed(frame(spark, SPEC.schema, ROWS))
    return sample_table


def test_seed_is_noop_for_existing_table(spark, table):
    table.seed(frame(spark, SPEC.schema, [(9, "z", 9)]))
    assert collect_sorted_rows(table.read()) == ROWS


def test_append_missing_skips_existing_keys(spark, table):
    for _ in range(2):
        table.append_missing(frame(spark, SPEC.schema, [(2, "other", 1), (5, "e", 1)]))
    assert collect_sorted_rows(table.read()) == [*ROWS, (5, "e", 1)]


def test_merge_rewrites_only_affected_partitions_and_can_empty_a_partition(
    spark, table
):
    unaffected_files = list_data_files(f"{table.folder.path}/day=3")
    table.merge(
        frame(spark, SPEC.schema, [(2, "new", 1), (5, "e", 4)]),
        deletes=frame(spark, SPEC.schema, [ROWS[2]]),
    )
    assert collect_sorted_rows(table.read()) == [
        (1, "a", 1),
        (2, "new", 1),
        (4, "d", 3),
        (5, "e", 4),
    ]
    assert list_data_files(f"{table.folder.path}/day=3") == unaffected_files
    assert list_data_files(Path(table.folder.path).parent) == list_data_files(
        table.folder.path
    )


def test_merge_recovers_all_rows_after_failure_during_partition_swap(
    spark, table, fail_once
):
    fail_once(Folder, "move_to", after=True)
    with pytest.raises(RuntimeError):
        table.merge(frame(spark, SPEC.schema, [(2, "new", 1)]))
    # Worst-case failure point: the old partition has been removed but its replacement is not yet in place.
    assert collect_sorted_rows(table.read()) == ROWS[2:]

    table.merge(frame(spark, SPEC.schema, [(2, "newer", 1)]))
    table.recover()
    assert collect_sorted_rows(table.read()) == [
        (1, "a", 1),
        (2, "newer", 1),
        *ROWS[2:],
    ]


def test_replace_partitions_backs_up_files_from_previous_run(
    spark, table, output, monkeypatch
):
    original_file_names = {file.name for file in list_data_files(table.folder.path)}
    monkeypatch.setattr("spreadscan.sinks.table._written_by_this_run", set())
    for value in ("new", "newer"):
        table.replace_partitions(
            frame(spark, SPEC.schema, [(1, value, 1)]), covering=[1, 2, 3]
        )
    assert collect_sorted_rows(table.read()) == [(1, "newer", 1)]
    backup_files = list_data_files(Path(output, "_tables", SPEC.name, "replaced"))
    assert (
        len(backup_files) == 3
        and {file.name for file in backup_files} == original_file_names
    )


def test_append_batch_is_idempotent_per_batch_id(spark, output):
    log_table = TableSpec("log", "id int").at(spark, output)
    for batch_id, value in [(0, 1), (1, 2), (1, 3)]:
        log_table.append_batch(frame(spark, "id int", [(value,)]), batch_id)
    assert collect_sorted_rows(log_table.read()) == [(1,), (2,)]


def test_replace_rejects_mismatched_column_types(spark, table):
    with pytest.raises(AnalysisException):
        table.replace(frame(spark, "id string, value string, day int", [("x", "a", 1)]))
    assert collect_sorted_rows(table.read()) == ROWS


def test_replace_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    unmanaged_file = tmp_path / SPEC.name / "notes.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("mine")
    with pytest.raises(FileExistsError):
        SPEC.at(spark, str(tmp_path)).replace(frame(spark, SPEC.schema, ROWS))
    assert unmanaged_file.read_text() == "mine"


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        files = [
            Path(uri.removeprefix("file://"))
            for uri in materialize(spark.range(3), "numbers").inputFiles()
        ]
        assert all(
            file.exists()
            and file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert files and not any(file.exists() for file in files)


def test_only_rejected_records_are_retried_in_one_batch_with_exponential_backoff(
    spark, tmp_path
):
    call_log = tmp_path / "calls.txt"

    def flaky_destination(chunk, attempt):
        with call_log.open("a") as file:
            print(chunk.num_rows, attempt, time.monotonic(), file=file)
        rejected_ids = (7, 8, 108, 208) if attempt == 1 else (7,)
        return [
            "Busy" if record_id in rejected_ids else None
            for record_id in chunk["record_id"].to_pylist()
        ]

    records_df = frame(
        spark, MESSAGES_SCHEMA, [(record_id, "key", "{}") for record_id in range(250)]
    )
    outcomes = collect_sorted_rows(
        deliver_records(records_df, flaky_destination),
        "record_id",
        "status",
        "attempts",
        "error_code",
    )

    assert outcomes[6:9] == [
        (6, "delivered", 1, None),
        (7, "failed", 3, "Busy"),
        (8, "delivered", 2, None),
    ]
    assert sum(status == "delivered" for _, status, _, _ in outcomes) == 249
    chunk_sizes, attempts, call_times = zip(
        *[map(float, line.split()) for line in call_log.read_text().splitlines()]
    )
    assert chunk_sizes == (100, 100, 50, 4, 1) and attempts == (1, 1, 1, 2, 3)
    assert call_times[3] - call_times[2] >= 0.2 and call_times[4] - call_times[3] >= 0.4


def test_kinesis_responses_map_to_delivery_outcomes(spark):
    class FakeKinesisClient:
        def put_records(self, **request):
            assert request["StreamName"] == "ticks" and all(
                record["PartitionKey"] for record in request["Records"]
            )
            return {
                "Records": [
                    {"ErrorCode": "Busy"} if row["Data"] == b"2" else {}
                    for row in request["Records"]
                ]
            }

    records_df = frame(spark, MESSAGES_SCHEMA, [(1, "", "1"), (2, "A", "2")])
    outcomes_df = deliver_records(
        records_df,
        KinesisDestination("ticks", FakeKinesisClient),
        DeliveryPolicy(max_attempts=1),
    )
    assert collect_sorted_rows(outcomes_df, "record_id", "error_code") == [
        (1, None),
        (2, "Busy"),
    ]


def test_folder_destination_writes_all_records_to_one_file_per_task(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "down stream")).create()
    rows = [(record_id, "열쇠", '{"a":1}') for record_id in range(7)]
    deliver_records(
        frame(spark, MESSAGES_SCHEMA, rows),
        FolderDestination(folder.uri),
        DeliveryPolicy(chunk_size=3),
    ).collect()
    assert (
        collect_sorted_rows(spark.read.parquet(folder.path)) == rows
        and len(folder.children()) == 1
    )
