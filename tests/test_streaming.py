"""Streaming jobs give the same result regardless of batch boundaries, restarts and replays."""

import base64
import json
import os
import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from embergrid import session
from embergrid.operators.maintenance import backfill_summary
from embergrid.plans.statements import load_statement
from embergrid.sources import envelope_log, streams
from embergrid.sources.catalog import CatalogTable
from embergrid.sources.partitioned import PartitionedTable
from embergrid.sources.tables import load
from embergrid.streaming import alerts, conditions, dashboard, ingest, intervals
from embergrid.streaming.runner import CommitLog
from tests.live import (
    OTHER_POSITION,
    HIGH,
    LOW,
    MIDDLING,
    FileStreamSource,
    running,
    wait_until,
)
from tests.support import (
    NOON,
    assert_same_rows,
    data_files,
    make_df,
    payload,
    reading,
    record,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def assert_crashes():
    """Run a job with a failure injected after it writes to ``output`` but before it commits its offsets."""
    original_write = PartitionedTable._write
    failing_paths = set()

    def write_then_fail(self, df, mode):
        original_write(self, df, mode)
        if self.path.startswith(tuple(failing_paths)):
            raise OSError("power cut")

    def run_with_failure(job, records, output: str) -> None:
        failing_paths.add(output)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(records, output)
        failing_paths.remove(output)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PartitionedTable, "_write", write_then_fail)
        yield run_with_failure


def stored(result):
    """Return a job's primary output as a DataFrame."""
    primary = result[0] if isinstance(result, tuple) else result
    if isinstance(primary, CatalogTable):
        return primary.scan()
    return primary.read() if isinstance(primary, PartitionedTable) else primary


@pytest.fixture(scope="module")
def eventful_records():
    """Generate three days of records for a few stations, with duplicates, gaps, clock skew and bad payloads."""
    rng = random.Random(23)
    stations = [
        (45.61, -78.02),
        OTHER_POSITION,
        (45.63, -78.01),
        (0.0, 0.0),
        (-0.0, 0.0),
        (None, 1.0),
    ]
    minutes, records = -900.0, []
    for sequence_no in range(500):
        minutes += rng.choices((0, 0.02, 5, 30, 180), (30, 30, 25, 13, 2))[0]
        lag = rng.choices(
            (0, 30, 60, 120, 121, -5, -6, 3000), (60, 12, 12, 5, 3, 3, 3, 2)
        )[0]
        weather = rng.choice(
            (
                HIGH,
                HIGH,
                MIDDLING,
                LOW,
                {"t": -40.0, "h": 60.0},
                {"t": 99.0},
                {"h": None},
            )
        )
        row = record(
            sequence_no,
            minutes,
            reading(minutes - lag, rng.choice(stations), **weather),
        )
        # Inject synthetic faults: duplicate a recent payload, truncate the payload or set it to null.
        if records and rng.random() < 0.15:
            row = (
                *row[:3],
                rng.choice(
                    (rng.choice(records[-9:])[3], records[-1][3], row[3][:20], None)
                ),
            )
        records.append(row)
    return records


JOBS = {
    "stream_region_summary": intervals.summarise_stream,
    "batch_counts": intervals.count_batches,
    "stream_to_dashboard": lambda *args: dashboard.daily_overview(
        dashboard.feed_dashboard(*args).read()
    ),
    "archive_raw_records": ingest.archive_records,
    "quarantine_rejects": lambda *args: ingest.split_rejects(*args)[1],
    "stream_drop_resends": ingest.drop_resends,
    "stream_daily_summary": conditions.keep_daily_summary,
    "stream_hourly_conditions": conditions.keep_hourly_conditions,
    "stream_sliding_risk": conditions.keep_sliding_risk,
    "stream_latest_conditions": conditions.keep_latest_conditions,
    "stream_risk_alerts": alerts.raise_alerts,
    "stream_high_risk_episodes": alerts.track_episodes,
    "stream_confirmed_risk": alerts.confirm_risk,
    "stream_silent_stations": alerts.report_silences,
}


@pytest.fixture(scope="module")
def assert_survives(spark, assert_crashes):
    """Check a job against its reference SQL, with a restart after the first batch and a crash in the second."""

    def check_recovery(work_dir, query_name, job, table_name, batches, data_dir):
        source = FileStreamSource(spark, work_dir, table_name)
        output = str(work_dir / "output")
        job(source.land(batches[0]), output)
        assert_crashes(job, source.land(*batches[1:]), output)
        columns, expected = run_sql(load_statement(query_name), data_dir)
        assert expected
        assert_same_rows(stored(job(source.land(), output)).select(*columns), expected)

    return check_recovery


STATEFUL_QUERIES = (
    *("stream_hourly_conditions", "stream_sliding_risk", "stream_risk_alerts"),
    *("stream_high_risk_episodes", "stream_confirmed_risk", "stream_silent_stations"),
)


def test_redelivered_log_lines_are_deduplicated(
    spark, tmp_path, assert_survives, tiny_dir
):
    lines = collect_rows(load(spark, tiny_dir, "agent_log_lines"))
    batches = [lines[:120], lines[60:]]
    assert_survives(
        tmp_path,
        "ingest_agent_logs",
        ingest.ingest_logs,
        "agent_log_lines",
        batches,
        tiny_dir,
    )
    counts = (
        spark.read.parquet(f"{tmp_path}/output/{name}").count()
        for name in ("readings", "quarantine")
    )
    assert sum(counts) == len(set(lines))


def test_delivery_retries_are_idempotent(spark, tmp_path, assert_survives, tiny_dir):
    deliveries = collect_rows(
        load(spark, tiny_dir, "delivery_batches").orderBy("invoked_at")
    )
    retries = [
        (batch_id + 10**6, time + timedelta(days=9), items)
        for batch_id, time, items in deliveries
    ]
    batches = [deliveries[:4], deliveries[4:] + retries]
    job = ingest.deliver_enriched
    assert_survives(
        tmp_path, "deliver_enriched_table", job, "delivery_batches", batches, tiny_dir
    )


def test_failed_and_missing_id_deliveries_are_quarantined_unchanged(spark, tmp_path):
    encoded = base64.b64encode(payload(reading()).encode()).decode()
    items = [
        {"recordId": "a", "data": "<>"},
        {"recordId": "a", "data": encoded},
        {"data": encoded},
        None,
    ]
    batches = FileStreamSource(spark, tmp_path, "delivery_batches").land(
        [(1, NOON, items)]
    )
    enriched, errors = ingest.deliver_enriched(batches, str(tmp_path / "output"))
    assert_same_rows(enriched.read().select("recordId", "ffwi"), [("a", 17.321785)])
    assert_same_rows(
        errors.read().select("pos", "data", "reason"),
        [
            (0, "<>", "ProcessingFailed"),
            (2, encoded, "MissingId"),
            (3, None, "ProcessingFailed"),
        ],
    )


def test_baselines_stay_fixed_across_restarts(
    spark, tmp_path, assert_survives, tiny_dir
):
    history = load(spark, tiny_dir, "readings")
    histories = iter([history, history.limit(0), history.limit(0)])
    rows = collect_rows(load(spark, tiny_dir, "stream_records"))

    def job(records, output):
        return alerts.flag_above_baseline(records, next(histories), output)

    batches = [rows[:300], rows[300:]]
    assert_survives(
        tmp_path, "stream_above_baseline", job, "stream_records", batches, tiny_dir
    )


def test_out_of_order_reading_retracts_the_only_alert_of_a_day(spark, tmp_path):
    def make_batch(sequence_no, minutes, weather):
        return [record(sequence_no, minutes, reading(minutes, **weather))]

    source = FileStreamSource(spark, tmp_path)
    output = str(tmp_path / "output")
    log = alerts.raise_alerts(
        source.land(make_batch(3, 3000, HIGH), make_batch(1, 0, HIGH)), output
    )
    assert collect_rows(log.read().select("sequence_no", "action")) == [(1, "raise")]
    alerts.raise_alerts(source.land(make_batch(2, 1500, LOW)), output)
    assert_same_rows(
        log.read().select("sequence_no", "action"),
        [(1, "raise"), (2, "clear"), (3, "raise")],
    )


def test_live_pipeline_stops_on_stage_failure_and_recovers_on_restart(
    spark, tmp_path, monkeypatch
):
    records = FileStreamSource(spark, tmp_path).land([record(1, 0, reading())])
    output = str(tmp_path / "output")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(dashboard, "export_result", lambda *args: 1 / 0)
        with dashboard.live_dashboard(records, output, "100 milliseconds") as pipeline:
            pipeline.wait()
    assert not spark.streams.active
    with dashboard.live_dashboard(records, output, "100 milliseconds") as pipeline:
        pipeline.catch_up()
        assert collect_rows(pipeline.serving.read().select("day", "reading_count")) == [
            (3, 1)
        ]


def test_text_record_ids_are_stable_across_restart_and_crash(
    spark, tmp_path, assert_crashes
):
    input_dir = tmp_path / "feed"
    output = str(tmp_path / "output")
    lines = [
        payload(reading(w=n / 2)) if n % 40 else ("", " uplink alive ")[n // 40 % 2]
        for n in range(120)
    ]
    input_dir.mkdir()
    with session.settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        records = streams.record_stream(spark, str(input_dir), "text")
        (input_dir / "first.json").write_text("\n".join(lines))
        ingest.take_in(records, output)
        (input_dir / "again.json").write_text("\n".join(lines))
        assert_crashes(ingest.take_in, records, output)
        outcomes = ingest.record_outcomes(*ingest.take_in(records, output))
    statuses = [
        "malformed" if not n % 40 else "valid" if n <= 100 else "out_of_range"
        for n in range(120)
    ]
    expected = [
        (str(record_id), *line)
        for record_id, line in enumerate(list(zip(lines, statuses)) * 2, 1)
    ]
    assert_same_rows(outcomes.select("record_id", "payload", "outcome"), expected)


def test_live_archive_can_be_queried_while_it_runs(spark, tmp_path):
    records = FileStreamSource(spark, tmp_path).land([record(1, 0, reading())])
    output = tmp_path / "archive"
    with running(
        spark,
        ingest.archive_records,
        records,
        str(output),
        "100 milliseconds",
        "raw_records",
    ) as job:
        wait_until((output / "_checkpoint/commits/0").exists, job)
        assert collect_rows(spark.sql("SELECT sequence_no, day FROM raw_records")) == [
            (1, 3)
        ]


def test_live_summary_job_is_append_only_and_reports_row_counts(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    output = str(tmp_path / "output")

    def wait_for_counts(batch_id: int) -> tuple[int, int]:
        commit = wait_until(lambda: CommitLog(spark, output).get(batch_id), job)
        return commit["records_in"], commit["rows_out"]

    records = source.land([record(1, 0, reading()), record(2, 1, reading(t=1.0))])
    with running(
        spark, intervals.summarise_stream, records, output, "100 milliseconds"
    ) as job:
        assert wait_for_counts(0) == (2, 1)
        initial_files = data_files(output)
        source.land(
            [
                record(3, 1, reading(t=2.0)),
                record(4, 1, reading(t=3.0)),
                record(5, 2, reading(t=99.0)),
            ]
        )
        assert wait_for_counts(1) == (3, 1)
    assert_same_rows(
        job.result().read().select("MedianTemperature", "reading_count"),
        [(65.0, 1), (2.0, 3)],
    )
    assert initial_files < (final_files := data_files(output))

    intervals.summarise_stream(source.land(), output)
    assert data_files(output) == final_files


def test_late_reading_merges_two_open_episodes(spark, tmp_path):
    on_time_records = [
        record(1, 0, reading(0, **HIGH)),
        record(2, 180, reading(180, **HIGH)),
    ]
    late_reading = reading(90, **HIGH)
    records = FileStreamSource(spark, tmp_path).land(
        on_time_records, [record(3, 210, late_reading)]
    )
    episodes = alerts.track_episodes(records, str(tmp_path / "output"))
    assert collect_rows(episodes.select("first_time", "reading_count")) == [(NOON, 3)]


def test_silent_station_is_reported_before_it_resumes(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    output = str(tmp_path / "output")
    initial_records = source.land(
        [record(1, 0, reading()), record(2, 181, reading(at=OTHER_POSITION))]
    )
    assert collect_rows(alerts.report_silences(initial_records, output)) == [
        (45.61, -78.02, NOON, None)
    ]
    resumed_records = source.land([record(3, 200, reading())])
    assert collect_rows(alerts.report_silences(resumed_records, output)) == [
        (45.61, -78.02, NOON, NOON + timedelta(minutes=200))
    ]


def test_side_outputs_account_for_every_record(spark, tmp_path):
    bad_time_rows = [reading(-121), reading(6), (None, *reading()[1:])]
    rows = [
        record(n, 0, row)
        for n, row in enumerate([*bad_time_rows, reading(), reading(t=99.0)])
    ]
    records = FileStreamSource(spark, tmp_path).land(rows)
    _, side_output = conditions.keep_hourly_conditions(records, str(tmp_path / "hours"))
    assert_same_rows(side_output.read().select("sequence_no"), [(0,), (1,), (2,)])
    valid, _ = ingest.split_rejects(records, str(tmp_path / "split"))
    assert_same_rows(valid.read().select("sequence_no"), [(0,), (1,), (2,), (3,)])


def test_refresh_updates_serving_table_only_after_query_succeeds(
    spark, tmp_path, monkeypatch
):
    def make_notification(event_id, *keys):
        return (event_id, NOON, [{"s3": {"object": {"key": key}}} for key in keys])

    def write_summary(*rows):
        return CatalogTable.declare(
            backfill_summary(make_df(spark, rows, "readings"), str(tmp_path / "source"))
        )

    source = FileStreamSource(spark, tmp_path, "file_notifications")
    output = str(tmp_path / "output")
    keys = [
        "s/year%3D2025/month%3D01/day%3D03/a",
        "s/year=2025/month=1/day=4/a",
        "s/year=2025/month=14/day=1/a",
    ]
    summary_table = write_summary(
        reading(0, t=1.0), reading(1440, t=1.0), reading(2880, t=1.0)
    )
    serving, undated = dashboard.refresh_days(
        source.land([make_notification(1, *keys, "s/_SUCCESS")] * 2),
        summary_table,
        output,
    )
    assert collect_rows(undated.read().select("object_key", "status")) == [
        ("s/_SUCCESS", 400)
    ]

    write_summary(reading(0, t=2.0), reading(1440, t=2.0), reading(4320, t=2.0))
    new_events = source.land(
        [make_notification(2, keys[1], "s/year=2025/month=1/day=6/b")]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(dashboard, "export_result", lambda *args: 1 / 0)
        dashboard.refresh_days(new_events, summary_table, output)
    assert_same_rows(
        serving.read().select("day", "MedianTemperature"), [(3, 1.0), (4, 1.0)]
    )
    dashboard.refresh_days(new_events, summary_table, output)
    assert_same_rows(
        serving.read().select("day", "MedianTemperature"),
        [(3, 1.0), (4, 2.0), (6, 2.0)],
    )
    assert len(os.listdir(f"{output}/query-results")) == 2


def test_log_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    lines = [
        json.dumps({"Data": payload(reading(w=n / 10))}) if n != 7 else ""
        for n in range(1, 301)
    ]
    for name in ("a.log", "b.log"):
        (tmp_path / "logs" / name).write_text("\n".join(lines))
    with session.settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        files = envelope_log.stream_log_files(spark, str(tmp_path / "logs"))
        readings, quarantine = ingest.ingest_logs(files, str(tmp_path / "output"))
    expected = [(n, n / 10) for n in range(1, 301) if n != 7]
    assert_same_rows(readings.read().select("line_no", "wind_speed"), expected * 2)
    assert_same_rows(
        quarantine.read().select("line_no", "reason"), [(7, "bad_envelope")] * 2
    )


def test_summary_job_reads_payloads_from_text_files(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "1.json").write_text(
        "\n".join([payload(reading()), "uplink alive"])
    )
    records = streams.record_stream(spark, str(tmp_path / "feed"), "text")
    table = intervals.summarise_stream(records, str(tmp_path / "output"))
    assert_same_rows(
        table.read().select("region", "AverageFFWI"), [("45.6_-78.0", 17.321785)]
    )


def test_kafka_messages_convert_to_stream_records(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages = make_df(
        spark, [(b"7", b"{}", 1, 2, NOON), (None, None, 0, 2, NOON)], schema
    )
    assert_same_rows(
        streams.from_kafka(messages),
        [(131_073, NOON, "7", "{}"), (131_072, NOON, "", None)],
    )


def test_streamed_readings_are_published_once(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "readings")
    output = str(tmp_path / "log")
    for minutes in (0, 1):
        ingest.publish_stream(source.land([reading(minutes)]), output)
    published = envelope_log.read_envelope_log(spark, output).select("Data")
    assert_same_rows(published, [(payload(reading(minutes)),) for minutes in (0, 1)])
