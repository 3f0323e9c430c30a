"""Tests for the command-line interface."""

import os
from datetime import timezone

import pytest

from embergrid import cli
from embergrid.operators.maintenance import summary_table
from embergrid.plans.statements import load_statement
from embergrid.streaming.ingest import archive_table
from tests.live import HIGH, running, wait_until
from tests.support import (
    NOON,
    assert_same_rows,
    data_files,
    payload,
    reading,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def run(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda: spark)
        yield lambda *args: cli.main([str(arg) for arg in args])


def assert_stored_output_matches(spark, output_dir, query_name, data_dir):
    columns, expected = run_sql(load_statement(query_name), data_dir)
    assert_same_rows(spark.read.parquet(str(output_dir)).select(*columns), expected)


@pytest.mark.parametrize(
    "words", [[], ["summarise-stream", "inbox"], ["query", "no_such_query", "tables"]]
)
def test_missing_or_invalid_arguments_exit_with_usage_error(capsys, words):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(words)
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err


@pytest.mark.parametrize(
    "words, listed", [([], "summarise-stream"), (["query"], "approx_heavy_senders")]
)
def test_help_lists_jobs_and_queries(capsys, words, listed):
    with pytest.raises(SystemExit):
        cli.main([*words, "--help"])
    assert listed in capsys.readouterr().out


def test_archive_compact_and_rebuild(spark, run, tiny_dir, tmp_path):
    run("archive", f"{tiny_dir}/stream_records.parquet", tmp_path / "archive")
    run("compact", tmp_path / "archive")
    files = data_files(tmp_path / "archive")
    assert len(files) == len({path.parent for path in files})
    run("rebuild", tmp_path / "archive", tmp_path / "days", "--day", "2025", "01", "04")
    assert {str(path.parent) for path in data_files(tmp_path / "days")} == {
        "year=2025/month=1/day=4"
    }
    run("rebuild", tmp_path / "archive", tmp_path / "days")
    assert data_files(tmp_path / "archive") == files
    assert_stored_output_matches(
        spark, tmp_path / "days", "rebuild_days_from_archive", tiny_dir
    )


def test_query_writes_result_to_output_path(spark, run, tiny_dir, tmp_path):
    run("query", "top_risk_regions", tiny_dir, "--output", tmp_path / "top")
    assert_stored_output_matches(spark, tmp_path / "top", "top_risk_regions", tiny_dir)


def test_published_logs_can_be_ingested(spark, run, tiny_dir, tmp_path):
    run("publish", f"{tiny_dir}/readings.parquet", tmp_path / "logs")
    run("ingest-logs", tmp_path / "logs", tmp_path / "ingested")
    assert_stored_output_matches(
        spark, tmp_path / "ingested" / "readings", "filter_valid_readings", tiny_dir
    )


def test_initialises_history_and_merges_stream_records(spark, run, tiny_dir, tmp_path):
    run("start-history", f"{tiny_dir}/readings.parquet", tmp_path)
    run("merge-history", f"{tiny_dir}/stream_records.parquet", tmp_path)
    assert_stored_output_matches(spark, tmp_path, "merge_stream_into_history", tiny_dir)


def test_enrich_writes_one_response_per_invocation_in_input_order(
    spark, run, tiny_dir, tmp_path
):
    batches_path = f"{tiny_dir}/delivery_batches.parquet"
    run("enrich", batches_path, tmp_path / "replies")
    id_exprs = ["invocation_id", "coalesce(records.recordId, array())"]
    responses_df = spark.read.json(str(tmp_path / "replies")).selectExpr(*id_exprs)
    assert_same_rows(
        responses_df,
        collect_rows(spark.read.parquet(batches_path).selectExpr(*id_exprs)),
    )


@pytest.mark.parametrize(
    "command, shown",
    [
        ("dashboard {tables}/stream_records.parquet {output}", "2025-01-06"),
        ("peek {tables}/stream_records.parquet {output}", "micro-batch 0"),
        (
            "ingest-logs {tables}/agent_log_lines.parquet {output} --format parquet",
            "stored",
        ),
        ("query preview_summary {tables}", "AverageFFWI: double"),
    ],
)
def test_commands_print_expected_output(
    run, tiny_dir, tmp_path, capsys, command, shown
):
    run(*(arg.format(tables=tiny_dir, output=tmp_path) for arg in command.split()))
    assert shown in capsys.readouterr().out


def test_delivery_and_baseline_jobs(spark, run, tiny_dir, tmp_path):
    run("deliver", f"{tiny_dir}/delivery_batches.parquet", tmp_path / "delivered")
    assert_stored_output_matches(
        spark, tmp_path / "delivered" / "enriched", "deliver_enriched_table", tiny_dir
    )
    input_paths = (
        f"{tiny_dir}/{table}.parquet" for table in ("stream_records", "readings")
    )
    run("above-baseline", *input_paths, tmp_path / "flagged")
    assert_stored_output_matches(
        spark, tmp_path / "flagged", "stream_above_baseline", tiny_dir
    )


def test_update_summary_upserts_late_data(spark, run, tiny_dir, tmp_path):
    history_path = f"{tiny_dir}/readings.parquet"
    late_path = str(tmp_path / "late")
    summary_path = str(tmp_path / "days")
    records_df = spark.read.parquet(f"{tiny_dir}/stream_records.parquet")
    records_df.filter("arrival_time >= TIMESTAMP '2025-01-04 00:00:00Z'").write.parquet(
        late_path
    )
    run("daily-summary", history_path, summary_path, "--updatable")
    run("update-summary", late_path, summary_path)
    _, expected = run_sql(load_statement("upsert_late_summaries"), tiny_dir)
    assert_same_rows(
        summary_table(spark, summary_path).read(), [row[:-2] for row in expected]
    )


@pytest.fixture(scope="module")
def text_outcomes(side_by_side, run, tiny_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("text")
    (base_dir / "feed").mkdir()
    (base_dir / "feed" / "1.json").write_text(
        "\n".join([payload(reading(**HIGH)), "uplink alive", ""])
    )
    os.utime(
        base_dir / "feed" / "1.json",
        (NOON.replace(tzinfo=timezone.utc).timestamp(),) * 2,
    )

    def check_command(command):
        history_args = [f"{tiny_dir}/readings.parquet"] * (command == "above-baseline")
        run(
            command,
            base_dir / "feed",
            *history_args,
            base_dir / command,
            "--format",
            "text",
        )
        assert command in ("peek", "silences", "above-baseline") or data_files(
            base_dir / command
        )

    return side_by_side(test_every_record_job_takes_text_files, check_command)


@pytest.mark.parametrize("command", [*cli._RECORD_JOBS, "above-baseline", "dashboard"])
def test_every_record_job_takes_text_files(request, text_outcomes, command):
    text_outcomes[request.node.callspec.id].result()


def test_dashboard_starts_on_empty_directory_and_processes_new_files(
    spark, run, tmp_path
):
    input_dir = tmp_path / "feed"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    with running(
        spark,
        run,
        "dashboard",
        input_dir,
        output_dir,
        "--format",
        "text",
        "--every",
        "100 milliseconds",
    ) as job:
        wait_until(lambda: spark.streams.active, job)
        (tmp_path / "draft").write_text(payload(reading()))
        (tmp_path / "draft").rename(input_dir / "1.json")
        wait_until((output_dir / "summary/_checkpoint/commits/0").exists, job)
        spark.streams.active[0].stop()
        job.result(timeout=60)
        assert not spark.streams.active
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/serving").select("day", "AverageFFWI"),
        [(3, 17.321785)],
    )


def test_set_option_passes_parameters_to_query(spark, run, tiny_dir, tmp_path):
    query_args = [
        "query",
        "producer_daily_health",
        tiny_dir,
        "--output",
        tmp_path / "health",
    ]
    run(*query_args, "--set", "period=2024-12-20,2024-12-21")
    assert (
        spark.read.parquet(f"{tmp_path}/health").select("event_date").distinct().count()
        == 2
    )
    with pytest.raises(SystemExit):
        run(*query_args, "--set", "week=3")


def test_ingest_redrive_and_expire_preserve_record_count(
    spark, run, tiny_dir, tmp_path
):
    records_path = f"{tiny_dir}/stream_records.parquet"
    run("take-in", records_path, tmp_path)
    run("redrive", tmp_path)
    run("expire", tmp_path / "archive", tmp_path / "cold", "--days", 1)
    live_count, cold_count = (
        archive_table(spark, f"{tmp_path}/{name}").read().count()
        for name in ("archive", "cold")
    )
    assert (
        0 < live_count < cold_count
        and live_count + cold_count == spark.read.parquet(records_path).count()
    )
