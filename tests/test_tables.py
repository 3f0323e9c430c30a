"""Tests for partitioned tables: idempotent reruns, crash recovery, compaction, the catalog and exports."""

import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from embergrid.operators import maintenance
from embergrid.sources.catalog import CatalogTable
from embergrid.sources.compaction import compact
from embergrid.sources.exports import export_result, select_day
from embergrid.sources.partitioned import PartitionedTable
from tests.support import (
    NOON,
    assert_same_rows,
    data_files,
    make_df,
    reading,
    record,
    collect_rows,
    track_file_reads,
)

SCHEMA = "id int, note string, year int, month int, day int"
ROWS = [
    (1, "a", 2024, 1, 5),
    (2, "b", 2024, 1, 5),
    (3, "c", 2024, 1, 6),
    (4, "d", None, None, None),
]
DAY = 24 * 60


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = PartitionedTable(spark, str(tmp_path / "a table"), SCHEMA)
    partitioned_table.append(make_df(spark, ROWS, SCHEMA))
    return partitioned_table


def partition_files(table_path, partition: str) -> set:
    return {path for path in data_files(table_path) if partition in path.parts}


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = partition_files(table.path, "day=6")
    changes = [
        (2, "new", 2024, 1, 5),
        (4, "new", None, None, None),
        (5, "e", 2024, 1, 7),
    ]
    table.upsert(make_df(spark, changes, SCHEMA), ["id", "year", "month", "day"])
    assert_same_rows(table.read(), [ROWS[0], ROWS[2], *changes])
    assert partition_files(table.path, "day=6") == files_before


def test_upsert_appends_new_keys_without_rewriting_files(spark, table):
    files_before = data_files(table.path)
    table.upsert(
        make_df(spark, [(5, "e", 2024, 1, 5), (None, "f", 2024, 1, 6)], SCHEMA), ["id"]
    )
    assert files_before < data_files(table.path)
    table.upsert(make_df(spark, [(None, "g", 2024, 1, 6)], SCHEMA), ["id"])
    assert_same_rows(
        table.read(), [*ROWS, (5, "e", 2024, 1, 5), (None, "g", 2024, 1, 6)]
    )


def test_append_ignores_uncommitted_files_from_a_killed_job(spark, table):
    (existing_file,) = partition_files(table.path, "day=6")
    stale_dir = Path(
        table.path, "_temporary/0/task_202501030000_0001_m_000000", existing_file.parent
    )
    stale_dir.mkdir(parents=True)
    shutil.copy(Path(table.path, existing_file), stale_dir / "part-killed.parquet")
    table.append(make_df(spark, ROWS[:1], SCHEMA))
    assert_same_rows(table.read(), ROWS + ROWS[:1])


def test_insert_missing_skips_existing_keys(spark, table):
    table.insert_missing(
        make_df(spark, [(1, "again", 2024, 1, 5), (5, "e", 2024, 1, 5)], SCHEMA), ["id"]
    )
    table.insert_missing(
        make_df(spark, [(4, "moved", 2030, 1, 1)], SCHEMA), ["id"], any_partition=True
    )
    assert_same_rows(table.read(), [*ROWS, (5, "e", 2024, 1, 5)])


def test_compaction_interrupted_mid_swap_recovers_on_next_run(
    spark, table, monkeypatch
):
    table.append(make_df(spark, ROWS, SCHEMA))
    original_write = PartitionedTable._write

    def write_partial_then_fail(self, df, mode):
        original_write(self, df.limit(1), mode)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "_write", write_partial_then_fail)
        compact(table)
    assert table.read().count() < 2 * len(ROWS)

    compact(PartitionedTable.open(spark, table.path))
    assert_same_rows(table.read(), ROWS * 2)
    assert len(data_files(table.path)) == 3
    table.append(make_df(spark, ROWS, SCHEMA))
    table.recover()
    assert_same_rows(table.read(), ROWS * 3)


def test_open_rejects_mismatched_partition_columns(spark, table):
    with pytest.raises(ValueError):
        PartitionedTable.open(spark, table.path, "year int, month int")
    with pytest.raises(FileNotFoundError):
        PartitionedTable.open(spark, table.path, "event_date date")


def test_large_partition_is_compacted_into_multiple_files(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), "id bigint, day int", ["day"], rebalance=False
    )
    table.append(spark.range(0, 60_000, numPartitions=12).withColumn("day", F.lit(1)))
    total_bytes = table.read_files().agg(F.sum("length")).first()[0]
    assert collect_rows(compact(table, target_bytes=total_bytes // 3 + 1)) == [
        (1, 12, 3)
    ]
    assert collect_rows(table.read().agg(F.count("id"), F.count_distinct("id"))) == [
        (60_000, 60_000)
    ]


def test_partitions_are_visible_in_catalog_only_after_recovery(table):
    catalog_table = CatalogTable.declare(table)
    counts = [(2024, 1, 5, 2), (2024, 1, 6, 1), (None, None, None, 1)]
    assert_same_rows(
        catalog_table.recovery_report(), [(*day, 0, n) for *day, n in counts]
    )
    assert_same_rows(
        catalog_table.recovery_report(), [(*day, n, n) for *day, n in counts]
    )


def test_table_name_cannot_be_reused_for_another_location(table, tmp_path):
    assert CatalogTable.declare(table, "taken") == CatalogTable.declare(table, "taken")
    with pytest.raises(ValueError, match="already stands for"):
        CatalogTable.declare(replace(table, path=str(tmp_path / "other")), "taken")


@pytest.mark.parametrize("folder", ["it's here", "100%25 é", "trailing/"])
def test_catalog_supports_special_characters_in_paths(spark, tmp_path, folder):
    table = PartitionedTable(spark, f"{tmp_path}/{folder}", SCHEMA)
    table.append(make_df(spark, ROWS, SCHEMA))
    catalog_table = CatalogTable.declare(table)
    catalog_table.recover_partitions()
    assert_same_rows(catalog_table.scan(), ROWS)


def test_exports_preserve_values_and_use_separate_directories(spark, table, tmp_path):
    rows = [
        (None, 0.1 + 0.2, NOON + timedelta(microseconds=1)),
        ("", None, None),
        (' a,"b"\n', 1e-300, NOON),
    ]
    exported = export_result(
        make_df(spark, rows, "text string, value double, time timestamp"), str(tmp_path)
    )
    assert set(collect_rows(exported)) == set(rows)
    assert_same_rows(
        export_result(select_day(table.read(), "2024", "01", "05"), str(tmp_path)),
        ROWS[:2],
    )
    assert_same_rows(
        export_result(select_day(table.read(), "2024", "13", "40"), str(tmp_path)), []
    )
    assert len(list((tmp_path / "query-results").iterdir())) == 3


def test_summary_backfill_and_update_are_idempotent(spark, tmp_path):
    history = make_df(
        spark,
        [reading(-DAY), reading(t=10.0), (None, None, None, 1.0, 2.0, 3.0)],
        "readings",
    )
    new_readings = [
        reading(t=20.0),
        reading(t=30.0),
        reading(DAY),
        ("bad", 1.0, None, 1.0, 2.0, 3.0),
    ]
    records = make_df(
        spark,
        [record(n, 0, row) for n, row in enumerate(new_readings)],
        "stream_records",
    )
    for _ in range(2):
        assert maintenance.start_summaries(history, str(tmp_path)).read().count() == 3
    files_before = partition_files(tmp_path, "day=2")
    for _ in range(2):
        summary = maintenance.update_summaries(records, str(tmp_path))
        assert_same_rows(
            summary.select("day", "MedianTemperature", "new_readings", "change"),
            [
                (2, 65.0, 0, "kept"),
                (3, 20.0, 2, "updated"),
                (4, 65.0, 1, "inserted"),
                (None, 1.0, 1, "updated"),
            ],
        )
    assert partition_files(tmp_path, "day=2") == files_before


def test_summary_updates_accumulate_and_read_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    history = [reading(-DAY * days, t=10.0) for days in range(5)]
    maintenance.start_summaries(make_df(spark, history, "readings"), str(tmp_path))
    first = [record(n, 0, reading(t=70.0)) for n in range(5)]
    second = [record(9, 0, reading(t=20.0))]
    files_read = track_file_reads(monkeypatch)
    for records, count in ((first, 5), (second, 6), (first, 6), (first + second, 6)):
        summary = maintenance.update_summaries(
            make_df(spark, records, "stream_records"), str(tmp_path)
        )
        assert collect_rows(
            summary.filter("day = 3").select("MedianTemperature", "new_readings")
        ) == [(70.0, count)]
    assert {path.parent.name for path in files_read if "_history" in path.parts} == {
        "event_date=2025-01-03"
    }


def test_summary_update_requires_reading_history(spark, tmp_path):
    maintenance.backfill_summary(make_df(spark, [reading()], "readings"), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        maintenance.update_summaries(
            make_df(spark, [], "stream_records"), str(tmp_path)
        )


def test_history_merge_is_order_independent(spark, tmp_path):
    initial_readings = [
        reading(-DAY),
        reading(0, t=1.0),
        reading(0, t=2.0),
        reading(1, t=3.0),
    ]
    table = maintenance.start_history(
        make_df(spark, initial_readings, "readings"), str(tmp_path)
    )
    files_before = partition_files(tmp_path, "event_date=2025-01-02")
    earlier = [
        record(1, 5, reading(0, t=9.0)),
        record(2, 5, reading(1, t=9.0)),
        record(3, 5, reading(2, t=9.0)),
    ]
    later = [
        record(4, 5, reading(0, t=0.0)),
        record(5, 6, reading(1, t=3.0)),
        record(0, 6, reading(2, t=4.0)),
    ]
    for records in (later, earlier, later):
        maintenance.merge_into_history(make_df(spark, records, "stream_records"), table)
        assert_same_rows(
            table.read().select("temperature", "change"),
            [(65.0, "kept"), (0.0, "updated"), (3.0, "kept"), (4.0, "inserted")],
        )
    assert partition_files(tmp_path, "event_date=2025-01-02") == files_before != set()
