"""Tests for table and file sinks, including failure recovery. Partial outputs are synthetic."""

import gzip
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    august,
    inject_failure,
    inject_first_attempt_failure,
    create_df,
    record,
    create_records_df,
    values,
    read_visible_files,
)
from wardledger import storage
from wardledger.facilities.schema import RECORD_FIELDS
from wardledger.operators import numbering
from wardledger.plans.chunk_export import write_snapshots
from wardledger.sinks import exports, file_tasks, named_files
from wardledger.sinks.batch_tables import AppendTable, UpsertTable
from wardledger.sinks.parquet_table import ParquetTable, StreamingTable
from wardledger.sources.bronze import read_bronze
from wardledger.sources.tables import read_records

DATED_SCHEMA = "id int, day date"


def test_catalog_table_is_snappy_compressed_partitioned_and_never_overwritten(
    spark, tmp_path
):
    df = create_df(spark, DATED_SCHEMA, [(1, august(1)), (2, None)])
    table = ParquetTable(
        spark, str(tmp_path / "it's 1%"), DATED_SCHEMA, "day", "dated_ids"
    )
    assert not table.exists() and table.read().count() == 0
    table.create(df)
    table.append(create_df(spark, DATED_SCHEMA, [(3, august(3))]))
    expected = [(1, august(1)), (2, None), (3, august(3))]
    assert values(spark.table("dated_ids"), "id", "day") == expected
    (part_file,) = (tmp_path / "it's 1%/day=2025-08-01").glob("*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "SNAPPY"

    with pytest.raises(FileExistsError):
        ParquetTable(spark, table.path, DATED_SCHEMA, "day").create(df)
    with pytest.raises(FileExistsError):
        ParquetTable(
            spark, str(tmp_path / "other"), DATED_SCHEMA, "day", "dated_ids"
        ).append(df)
    assert (
        ParquetTable(spark, table.path, DATED_SCHEMA, "day", "dated_ids").read().count()
        == 3
    )


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), DATED_SCHEMA, "day")
    table.append(create_df(spark, DATED_SCHEMA, [(1, august(1))]))
    uncommitted_dir = (
        tmp_path / "_temporary/0/task_20250801_0001_m_000000/day=2025-08-02"
    )
    shutil.copytree(tmp_path / "day=2025-08-01", uncommitted_dir)
    table.append(create_df(spark, DATED_SCHEMA, [(2, august(2))]))
    assert values(table.read(), "id") == [1, 2]


def test_replace_dates_overwrites_or_clears_only_requested_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), DATED_SCHEMA, "day")
    table.create(
        create_df(spark, DATED_SCHEMA, [(day, august(day)) for day in (1, 2, 3)])
    )
    untouched_files = read_visible_files(tmp_path / "day=2025-08-03")
    replacement_df = create_df(spark, DATED_SCHEMA, [(10, august(1)), (30, august(3))])
    table.replace_dates(replacement_df, [august(1), august(2), august(9)])
    assert values(table.read(), "id") == [3, 10]
    assert read_visible_files(tmp_path / "day=2025-08-03") == untouched_files
    with pytest.raises(ValueError):
        ParquetTable(spark, str(tmp_path), DATED_SCHEMA).replace_partitions(
            replacement_df
        )


def test_failed_batch_leaves_table_unchanged(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        table.write(inject_failure(spark.range(2, 50)))
    assert (table.batch_count(), values(table.read(), "id")) == (1, [0, 1])
    table.write(spark.range(2, 4))
    assert (table.batch_count(), values(table.read(), "id")) == (2, [0, 1, 2, 3])


def test_micro_batch_is_written_exactly_once_across_retries(
    spark, tmp_path, monkeypatch
):
    table = StreamingTable(spark, str(tmp_path), DATED_SCHEMA, "day")
    original_move = storage.move
    df = create_df(spark, DATED_SCHEMA, [(1, august(1)), (2, august(2))])
    with pytest.raises(Exception, match="made-up failure"):
        table.write_batch(inject_failure(df), 0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "move", lambda *args: original_move(*args) or 1 / 0)
        table.write_batch(df, 0)
    for batch_id in (0, 0, 1):
        table.write_batch(df, batch_id)
    assert values(table.read(), "id") == [1, 1, 2, 2]


def test_appended_batches_are_compacted_without_losing_or_duplicating_rows(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    input_dir_counts = []
    for batch_index in range(8):
        # The first batch directories stay uncompacted and must still be read after MERGE_EVERY changes.
        monkeypatch.setattr(AppendTable, "MERGE_EVERY", 16 if batch_index < 2 else 2)
        table.write(create_df(spark, "id bigint", [(batch_index,)] * 2))
        input_dir_counts.append(
            len({uri.split("/")[-2] for uri in table.read().inputFiles()})
        )
        assert values(table.read(), "id") == sorted([*range(batch_index + 1)] * 2)
    assert input_dir_counts == [1, 2, 3, 1, 2, 2, 3, 1] and table.batch_count() == 8


def test_upsert_replaces_all_rows_for_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "FULL_COPY_EVERY", 3)
    table = UpsertTable(spark, str(tmp_path), "key string, n int", ["key"])
    expected = {}
    batches = [["a", "a", None], ["b"], ["a"], [None, None], [], ["c", "b"], ["a"]]
    for batch_index, keys in enumerate(batches):
        table.write(
            create_df(spark, "key string, n int", [(key, batch_index) for key in keys])
        )
        expected |= {key: [(key, batch_index)] * keys.count(key) for key in keys}
        assert_same_rows(table.read().collect(), sum(expected.values(), []))
    assert len({uri.split("/")[-2] for uri in table.read().inputFiles()}) == 1


def test_csv_export_overwrites_partial_output_and_skips_when_complete(spark, tmp_path):
    rows = [(" a ", None), ('x,"y"\r\nz', "\\")]
    (tmp_path / "part-unfinished.txt").write_text("half a rec")
    assert exports.export_csv_once(
        create_df(spark, "a string, b string", rows), str(tmp_path)
    )
    assert_same_rows(
        exports.read_csv_export(spark, [str(tmp_path)], ("a", "b")).collect(), rows
    )
    exported_files = read_visible_files(tmp_path)
    assert not exports.export_csv_once(spark.range(3), str(tmp_path))
    assert read_visible_files(tmp_path) == exported_files


def test_json_lines_export_never_overwrites_existing_directory(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        exports.export_json_lines(spark.range(1), str(tmp_path))
    assert read_visible_files(tmp_path) == {"precious.txt": b"keep"}


def test_multiple_tasks_write_one_sorted_file_per_key(spark, tmp_path, as_if_large):
    key_col = F.when(F.col("id") % 2 == 0, "even.csv").otherwise("deep/odd.csv.gz")
    df = spark.range(999, -1, -1)
    text_col = F.col("id").cast("string")
    (tmp_path / "even.csv").write_text("yesterday's")
    named_files.write_sorted_files(
        df, str(tmp_path), key_col, text_col, ["id"], "\r\n", "id"
    )
    files = read_visible_files(tmp_path)
    expected_even, expected_odd = (
        "".join(f"{n}\r\n" for n in ["id", *range(start, 1000, 2)]) for start in (0, 1)
    )
    assert files["even.csv"].decode() == expected_even
    assert gzip.decompress(files["deep/odd.csv.gz"]).decode() == expected_odd
    assert {path.name for path in tmp_path.iterdir()} == {"even.csv", "deep"}


def test_task_retry_does_not_duplicate_lines(spark, tmp_path, as_if_large):
    df = inject_first_attempt_failure(spark.range(400, numPartitions=4))
    text_col = F.col("id").cast("string")
    part_col = F.spark_partition_id()
    named_files.write_named_files(
        df, str(tmp_path), F.lit("all.txt"), text_col, part_col
    )
    assert read_visible_files(tmp_path) == {
        "all.txt": "".join(f"{n}\n" for n in range(400)).encode()
    }


def test_large_file_is_restored_from_parts_in_order(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(named_files, "_LINES_PER_PIECE", 10)
    rows = [
        (key, n, str(n))
        for key in ("long.jsonl", "unlisted.jsonl")
        for n in range(300, 0, -1)
    ]
    lines_df = create_df(
        spark, "source_key string, line_no bigint, line_text string", rows
    )
    listing_df = create_df(
        spark, "source_key string", [("long.jsonl",), ("empty.jsonl.gz",)]
    )
    named_files.restore_raw_files(lines_df, str(tmp_path), listing_df)
    content = "".join(f"{n}\n" for n in range(1, 301)).encode()
    assert read_visible_files(tmp_path) == {
        "long.jsonl": content,
        "empty.jsonl.gz": b"",
    }


def test_snapshot_export_round_trips_records(spark, tmp_path, odd_dir):
    records_df = read_records(spark, odd_dir)
    write_snapshots(
        inject_first_attempt_failure(records_df), str(tmp_path), chunk_size=7
    )
    expected_df = records_df.filter("snapshot_date IS NOT NULL").select(*RECORD_FIELDS)
    reloaded_df = read_bronze(spark, str(tmp_path)).select(*RECORD_FIELDS)
    assert_same_rows(reloaded_df.collect(), expected_df.collect())
    for snapshot_dir in (tmp_path / "batch").iterdir():
        *full_chunk_sizes, last_chunk_size = (
            content.count(b"\n")
            for content in read_visible_files(snapshot_dir).values()
        )
        assert set(full_chunk_sizes) <= {7} and 1 <= last_chunk_size <= 7


def test_chunks_are_filled_across_block_boundaries_within_task(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(numbering, "BLOCK_BYTES", 4096)
    interleaved_records = [
        record(facility_id=f"FAC{n}", snapshot_date=august(1 + n % 3))
        for n in range(204)
    ]
    records_df = create_records_df(spark, *interleaved_records).coalesce(2)
    block_sizes_df = (
        numbering.assign_sorted_blocks(records_df, "snapshot_date")
        .groupBy("block")
        .count()
    )
    assert max(values(block_sizes_df, "count")) <= 21

    write_snapshots(records_df, str(tmp_path), chunk_size=10)
    chunk_sizes = [
        content.count(b"\n") for content in read_visible_files(tmp_path).values()
    ]
    assert chunk_sizes == ([10] * 6 + [8]) * 3
    reloaded_df = read_bronze(spark, str(tmp_path))
    assert_same_rows(
        *(df.select(*RECORD_FIELDS).collect() for df in (reloaded_df, records_df))
    )
    key_date_pairs = values(reloaded_df, "source_key", "snapshot_date")
    assert all(key.startswith(f"batch/{day}/") for key, day in key_date_pairs)


def test_chunk_size_must_be_positive(spark, tmp_path):
    with pytest.raises(ValueError):
        write_snapshots(create_records_df(spark, record()), str(tmp_path), chunk_size=0)


def test_reexport_fails_with_fewer_chunks_and_overwrites_with_same_count(
    spark, tmp_path
):
    records_df = create_records_df(spark, *[record()] * 10)
    write_snapshots(records_df, str(tmp_path), chunk_size=4)
    with pytest.raises(FileExistsError, match="facilities_0003"):
        write_snapshots(records_df, str(tmp_path), chunk_size=5)
    write_snapshots(records_df, str(tmp_path), chunk_size=4)
    assert read_bronze(spark, str(tmp_path)).count() == 10


def test_stored_path_escapes_only_unsafe_keys():
    safe_keys = ["_hidden/.dot", "c:d", "~00", "x.bz2", "a/.../b", "..x/y.."]
    assert list(map(file_tasks.stored_path, safe_keys)) == safe_keys
    for key in ["../../up", "/absolute", "a//b", "a/./b", "dir/", *safe_keys]:
        path = file_tasks.stored_path(key)
        assert (
            not {"", ".", ".."} & set(path.split("/"))
            and file_tasks.path_to_key(path) == key
        )
