"""Micro-batch I/O scales with the size of the batch, not with the size of the stored history."""

import pytest
from pyspark.sql import functions as F

from embergrid.operators import summary
from embergrid.session import settings
from embergrid.sources import files
from embergrid.sources.catalog import CatalogTable
from embergrid.streaming import conditions, ingest, intervals
from embergrid.streaming.runner import CommitLog
from embergrid.streaming.seen_ids import SeenIds
from tests.live import FileStreamSource, running, wait_until
from tests.support import (
    assert_same_rows,
    data_files,
    make_df,
    reading,
    record,
    collect_rows,
    track_file_reads,
)

DAY = 24 * 60


def past_records(days: int) -> list[tuple]:
    """Build one record per day, ending on the test date, each from a different station."""
    return [
        record(-day, -day * DAY, reading(-day * DAY, (45.61 + day, -78.02)))
        for day in range(days)
    ]


@pytest.mark.parametrize("notes", [0, 1, 2, 3, 8, 1000])
def test_latest_commit_is_found_without_listing_the_commit_log(
    spark, tmp_path, monkeypatch, notes
):
    (tmp_path / "_checkpoint/ledger").mkdir(parents=True)
    for batch_id in range(notes):
        (tmp_path / f"_checkpoint/ledger/{batch_id}.json").touch()
    exists_calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    monkeypatch.delattr(files, "children")
    assert (
        CommitLog(spark, str(tmp_path)).last_number() == notes - 1
        and len(exists_calls) <= 21
    )


def test_late_record_recomputes_only_its_interval_once(spark, tmp_path, monkeypatch):
    source = FileStreamSource(spark, tmp_path)
    output = str(tmp_path / "output")
    batches = [
        [record(n, n, reading(n)) for n in minutes]
        for minutes in ((0, 1), (2, 3), (60, 61), (120, 121))
    ]
    intervals.summarise_stream(source.land(*batches), output)

    input_counts = []
    original_batch_summary = summary.batch_summary
    monkeypatch.setattr(
        summary,
        "batch_summary",
        lambda df: input_counts.append(df.count()) or original_batch_summary(df),
    )
    files_read = track_file_reads(monkeypatch)
    table = intervals.summarise_stream(
        source.land([record(999, 1, reading(1))]), output
    )
    journal_files = [path for path in files_read if "_journal" in path.parts]
    assert input_counts == [2] and CommitLog(spark, output).get(4)["rows_out"] == 1
    # The old hour's two files were compacted into one, and the late record adds another.
    assert len(journal_files) == 2 and len({path.parent for path in journal_files}) == 1
    assert sorted(collect_rows(table.read().select("reading_count"))) == [(1,)] * 7 + [
        (2,)
    ]


@pytest.mark.parametrize("days", [3, 30])
def test_daily_summary_reads_and_rewrites_only_the_affected_partition(
    spark, tmp_path, monkeypatch, days
):
    source = FileStreamSource(spark, tmp_path)
    output = str(tmp_path / "output")
    conditions.keep_daily_summary(source.land(past_records(days)), output)
    files_before = data_files(output)
    files_read = track_file_reads(monkeypatch)
    conditions.keep_daily_summary(source.land([record(1, 1, reading(1))]), output)
    assert len(files_read) == len(files_before - data_files(output)) == 1


def test_approximate_daily_median_is_within_tolerance(spark, tmp_path):
    rows = [record(n, 0, reading(t=n / 1000)) for n in range(30_000)]
    records = FileStreamSource(spark, tmp_path).land(rows[20_000:], rows[:20_000])
    (day,) = (
        conditions.keep_daily_summary(records, str(tmp_path / "output"))
        .read()
        .collect()
    )
    assert day.reading_count == 30_000 and day.MedianTemperature == pytest.approx(
        15, abs=0.3
    )


@pytest.mark.parametrize("stations", [3, 30])
def test_latest_conditions_are_append_only_between_compactions(
    spark, tmp_path, stations
):
    source = FileStreamSource(spark, tmp_path)
    output = str(tmp_path / "output")

    def run_batch(rows):
        return conditions.keep_latest_conditions(
            source.land(rows), output, shards=1, compact_every=3
        )

    run_batch(past_records(stations))
    files_before = data_files(output)
    assert run_batch([record(1, 1, reading(1))]).count() == stations
    assert (
        files_before < data_files(output)
        and spark.read.parquet(output).count() == stations + 1
    )
    assert collect_rows(
        run_batch([record(2, 2, reading(-5))]).agg(F.max("sequence_no"))
    ) == [(1,)]
    assert spark.read.parquet(output).count() == stations


@pytest.mark.parametrize("days", [3, 30])
def test_live_archive_registers_only_current_batch_partitions(
    spark, tmp_path, monkeypatch, days
):
    source = FileStreamSource(spark, tmp_path)
    output = tmp_path / "archive"
    archive = ingest.archive_records(source.land(past_records(days)), str(output))
    added = []
    original_add = CatalogTable.add_partitions
    with running(
        spark, ingest.archive_records, source.land(), str(output), "100 milliseconds"
    ) as job:
        wait_until(lambda: spark.streams.active, job)
        monkeypatch.delattr(CatalogTable, "recover_partitions")
        monkeypatch.setattr(
            CatalogTable,
            "add_partitions",
            lambda *args: added.extend(args[1]) or original_add(*args),
        )
        source.land(
            [record(1, DAY, reading(DAY)), record(2, DAY, (None, *reading()[1:]))]
        )
        wait_until((output / "_checkpoint/commits/1").exists, job)
    assert len(added) == 2
    assert_same_rows(
        archive.scan().filter("sequence_no > 0").select("day"), [(4,), (None,)]
    )


def rows_scanned(df) -> int:
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        s.metrics().apply("numOutputRows").value()
        for s in scans
        if "parquet" in s.nodeName()
    )


@pytest.mark.parametrize("stored", [3_000, 30_000])
def test_new_delivery_ids_are_detected_without_scanning_stored_ids(
    spark, tmp_path, stored
):
    seen_ids = SeenIds(spark, str(tmp_path), "id")
    for batch_id in range(3):
        seen_ids.add(
            spark.range(batch_id, stored, 3).select(F.col("id").cast("string")),
            batch_id,
        )
    new_ids = [(f"new {n}",) for n in range(100)]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            rows_scanned(seen_ids.among(make_df(spark, new_ids, "id string"), 3)) == 0
        )
    with_retries = make_df(spark, [*new_ids, ("0",), ("1",), ("2",)], "id string")
    assert_same_rows(seen_ids.among(with_retries, 3), [("0",), ("1",), ("2",)])
    assert_same_rows(seen_ids.among(with_retries, 2), [("0",), ("1",)])
