"""Tests for the per-reading shuffle, sort and storage cost of full-history jobs. All readings are synthetic."""

import gzip
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from embergrid import session
from embergrid.operators import series, vetting
from embergrid.scaling import joins, sequences, tasks
from embergrid.sources import envelope_log
from embergrid.sources.partitioned import PartitionedTable
from embergrid.sources.streams import record_stream
from embergrid.sources.tables import load
from embergrid.streaming import ingest
from tests.support import (
    assert_matches_statement,
    payload,
    reading,
    collect_rows,
    rows_read,
    shuffled_bytes,
    write_tables,
)

STATIONS, HOURS = 500, 72
NUM_READINGS = STATIONS * HOURS


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write hourly readings in time order. One sensor is stuck across two day boundaries and one has a spike."""
    rng = random.Random(17)
    stations = [(rng.uniform(-40, 40), rng.uniform(-90, 90)) for _ in range(STATIONS)]
    rows = []
    for hour in range(HOURS):
        for station_index, station in enumerate(stations):
            measurements = [
                round(rng.uniform(low, low + 10), 2) for low in (50, 40, 10)
            ]
            if station_index == 0 and 5 <= hour < 45:
                measurements = [55.0, 45.0, 15.0]
            if (station_index, hour) == (1, 12):
                measurements[0] = 79.0
            rows.append(reading(60 * hour + rng.random(), station, *measurements))
    return write_tables(tmp_path_factory.mktemp("history"), readings=rows)


def test_stuck_sensor_detection_stays_within_shuffle_budget(spark, history):
    readings_df = load(spark, history, "readings")
    bytes_before = shuffled_bytes(spark)
    assert collect_rows(
        series.find_stuck_runs(readings_df).select("reading_count")
    ) == [(40,)]
    assert shuffled_bytes(spark) - bytes_before < 14 * NUM_READINGS


def test_validation_handles_bucket_and_fingerprint_collisions(
    spark, history, monkeypatch
):
    monkeypatch.setattr(series, "_FINGERPRINT_BITS", 4)
    monkeypatch.setattr(sequences, "_SPREAD_BITS", 1)
    monkeypatch.setattr(sequences, "BUSY_DAY_ROWS", 4000)
    monkeypatch.setattr(vetting, "ROWS_PER_TASK", 200)
    report = assert_matches_statement(spark, "publish_trusted_history", history)
    totals = [sum(counts) for counts in zip(*(row[2:9] for row in report))]
    assert totals == [0, 0, 0, 40, 1, 0, NUM_READINGS - 41]


def test_detects_stuck_sensors_when_repeats_exceed_broadcast_threshold(
    spark, history, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert len(assert_matches_statement(spark, "stuck_sensor_runs", history)) == 1


def test_validated_partitions_are_small_enough_to_sort_in_memory(
    spark, history, tmp_path, monkeypatch
):
    rows_per_task = NUM_READINGS // (6 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(tasks, "ROWS_IN_MEMORY", rows_per_task)
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", rows_per_task // 2)
    partition_sizes = Counter()
    original_replace_partitions = PartitionedTable.replace_partitions

    def spy_replace_partitions(table, df):
        partition_sizes.update(collect_rows(df.select(F.spark_partition_id())))
        original_replace_partitions(table, df)

    monkeypatch.setattr(PartitionedTable, "replace_partitions", spy_replace_partitions)
    with session.settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        vetting.publish_trusted(load(spark, history, "readings"), str(tmp_path))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.files.minPartitionNum") is None
    assert (
        partition_sizes.total() == NUM_READINGS
        and max(partition_sizes.values()) < 2 * rows_per_task
    )


def test_validation_steps_reuse_counts(spark, history, tmp_path):
    rows_before = rows_read(spark)
    vetting.publish_trusted(load(spark, history, "readings"), str(tmp_path))
    assert rows_read(spark) - rows_before < 11.5 * NUM_READINGS


@pytest.mark.parametrize("clock_stands_still", [False, True])
def test_validation_handles_edge_case_rows_with_skewed_station(
    spark, tmp_path, monkeypatch, clock_stands_still
):
    monkeypatch.setattr(sequences, "BUSY_DAY_ROWS", 100)
    monkeypatch.setattr(vetting, "ROWS_PER_TASK", 500)
    skewed_rows = [
        reading(0 if clock_stands_still else n / 50, t=40 + n / 100)
        for n in range(3000)
    ]
    null_timestamp_rows = [(None, 1.0, 1.0, 50.0, 40.0, 10.0)] * 600
    edge_case_rows = [
        reading(5, (None, 1.0)),
        reading(5, t=None),
        (None,) * 6,
        *[reading(-1440, (2.0, 2.0))] * 2,
    ]
    input_dir = write_tables(
        tmp_path, readings=skewed_rows + null_timestamp_rows + edge_case_rows
    )
    rows_before = rows_read(spark)
    report = assert_matches_statement(spark, "publish_trusted_history", input_dir)
    totals = [sum(counts) for counts in zip(*(row[2:9] for row in report))]
    superseded_count, max_scans = (3000, 17) if clock_stands_still else (1, 13)
    assert totals == [2, 601, superseded_count, 0, 0, 0, 3002 - superseded_count]
    assert rows_read(spark) - rows_before < max_scans * sum(totals)


def test_explain_risk_change_shuffles_narrow_rows(spark, history):
    bytes_before = shuffled_bytes(spark)
    report = assert_matches_statement(spark, "explain_risk_change", history)
    assert sum(row[2] for row in report) == STATIONS * (HOURS - 24)
    assert shuffled_bytes(spark) - bytes_before < 75 * NUM_READINGS


def test_hour_pairing_handles_duplicates_nulls_and_edge_case_coordinates(
    spark, tmp_path
):
    duplicates = [
        reading(0),
        reading(59, w=5.0),
        reading(59, w=6.0),
        reading(1440, w=7.0),
    ] * 2
    signed_zeros = [reading(0, (0.0, -0.0)), reading(1440, (-0.0, 0.0), t=70.0)]
    before_epoch = [
        (f"1969-12-{day}T23:{minute}:00", 1.0, 1.0, 70.0, 80.0, float(day - minute / 2))
        for day in (30, 31)
        for minute in (10, 50)
    ]
    missing_day = [reading(0, (2.0, 2.0)), reading(2880, (2.0, 2.0))]
    unscored_combination = [
        reading(0, (3.0, 3.0), t=-40.0),
        reading(1440, (3.0, 3.0), h=60.0),
    ]
    incomplete = [
        reading(0, (None, 1.0)),
        reading(1440, (None, 1.0)),
        reading(1441, t=None),
        (None,) * 6,
    ]
    rows = (
        duplicates
        + signed_zeros
        + before_epoch
        + missing_day
        + unscored_combination
        + incomplete
    )
    report = assert_matches_statement(
        spark, "explain_risk_change", write_tables(tmp_path, readings=rows)
    )
    assert {row[0]: row[2] for row in report} == {
        "45.6_-78.0": 1,
        "0.0_0.0": 1,
        "1.0_1.0": 1,
    }


def test_compressed_logs_preserve_content_and_limit_lines_per_file(
    spark, history, tmp_path, monkeypatch
):
    monkeypatch.setattr(envelope_log, "LINES_PER_COMPRESSED_FILE", 10_000)
    readings_df = load(spark, history, "readings")
    envelope_log.write_envelope_log(readings_df, str(tmp_path / "plain"))
    envelope_log.write_envelope_log(
        readings_df, str(tmp_path / "packed"), compressed=True
    )
    uncompressed = b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("plain/part-*"))
    )
    compressed_parts = [
        path.read_bytes() for path in sorted(tmp_path.glob("packed/part-*"))
    ]
    assert b"".join(map(gzip.decompress, compressed_parts)) == uncompressed
    assert (
        len(compressed_parts) == 4
        and sum(map(len, compressed_parts)) < len(uncompressed) / 4
    )

    log_stream = envelope_log.stream_log_files(spark, str(tmp_path / "packed"))
    ingested_df = ingest.ingest_logs(log_stream, str(tmp_path / "output"))[0].read()
    assert sorted(collect_rows(ingested_df.select(*readings_df.columns))) == sorted(
        collect_rows(readings_df)
    )
    line_stats_df = (
        ingested_df.groupBy("log_file")
        .agg(F.max("line_no"), F.count_distinct("line_no"))
        .drop("log_file")
    )
    assert (
        sorted(collect_rows(line_stats_df)) == [(6000, 6000)] + [(10_000, 10_000)] * 3
    )


def test_log_ingestion_shuffles_only_for_table_write(spark, history, tmp_path):
    envelope_log.write_envelope_log(
        load(spark, history, "readings"), str(tmp_path / "logs")
    )
    log_stream = envelope_log.stream_log_files(spark, str(tmp_path / "logs"))
    bytes_before = shuffled_bytes(spark)
    table, _ = ingest.ingest_logs(log_stream, str(tmp_path / "output"))
    bytes_after_ingest = shuffled_bytes(spark)
    assert len(collect_rows(table.balanced(table.read()))) == NUM_READINGS
    assert bytes_after_ingest - bytes_before < 1.2 * (
        shuffled_bytes(spark) - bytes_after_ingest
    )


@pytest.fixture
def inbox(tmp_path):
    """Write two text files of valid, duplicate, empty and invalid lines.

    Return the directory and the (line, expected outcome) pairs.
    """
    lines = [
        (payload(reading()), "valid"),
        (payload(reading()), "valid"),
        ("", "malformed"),
        (' {"timestamp": ', "malformed"),
        (payload((None,) * 6), "missing_measure"),
        (payload(reading(1440, t=99.0)), "out_of_range"),
    ] * 100
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name in ("a.txt", "b.txt"):
        (input_dir / name).write_text("".join(f"{line}\n" for line, _ in lines))
    return str(input_dir), lines * 2


def test_text_ingestion_reads_each_line_once(spark, inbox, tmp_path):
    (input_dir, lines), rows_before = inbox, rows_read(spark)
    ingest.take_in(record_stream(spark, input_dir, "text"), str(tmp_path / "output"))
    assert len(lines) <= rows_read(spark) - rows_before < 1.1 * len(lines)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_edge_case_lines_are_numbered_in_order_across_splits(
    spark, inbox, tmp_path, monkeypatch, hashes_collide
):
    input_dir, lines = inbox
    if hashes_collide:
        monkeypatch.setattr(
            F, "xxhash64", lambda *cols: F.pmod(F.hash(*cols), F.lit(2))
        )
    with session.settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        tables = ingest.take_in(
            record_stream(spark, input_dir, "text"), str(tmp_path / "output")
        )
    outcomes_df = ingest.record_outcomes(*tables).select(
        F.col("record_id").cast("long"), "payload", "outcome"
    )
    assert sorted(collect_rows(outcomes_df)) == [
        (record_id, *line) for record_id, line in enumerate(lines, 1)
    ]
