"""Command-line interface with one subcommand per job."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from embergrid.operators import enrichment, maintenance, upkeep, vetting
from embergrid.plans.registry import all_queries
from embergrid.session import build_session
from embergrid.sources import compaction, envelope_log, exports, streams
from embergrid.sources.catalog import CatalogTable
from embergrid.sources.partitioned import DATE_PARTITION_SCHEMA, PartitionedTable
from embergrid.sources.tables import read_parquet, stream_parquet
from embergrid.streaming import alerts, conditions, dashboard, ingest, intervals

# Jobs that require only a record stream, an output directory and a trigger interval.
_RECORD_JOBS = {
    "summarise-stream": intervals.summarise_stream,
    "count-batches": intervals.count_batches,
    "archive": ingest.archive_records,
    "split-rejects": ingest.split_rejects,
    "take-in": ingest.take_in,
    "drop-resends": ingest.drop_resends,
    "peek": ingest.peek,
    "live-days": conditions.keep_daily_summary,
    "live-hours": conditions.keep_hourly_conditions,
    "live-risk": conditions.keep_sliding_risk,
    "live-stations": conditions.keep_latest_conditions,
    "alerts": alerts.raise_alerts,
    "episodes": alerts.track_episodes,
    "confirmations": alerts.confirm_risk,
    "silences": alerts.report_silences,
}


def _read_record_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return streams.record_stream(spark, args.source, args.format, dict(args.option))


def _run_record_job(job: Callable, spark: SparkSession, args: Namespace) -> None:
    job(_read_record_stream(spark, args), args.output, args.every, **dict(args.set))


def _flag_above_baseline(spark: SparkSession, args: Namespace) -> None:
    """Flag streaming readings whose index exceeds their region's historical baseline."""
    history_df = read_parquet(spark, args.history, "readings")
    alerts.flag_above_baseline(
        _read_record_stream(spark, args), history_df, args.output, args.every
    )


def _run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the record stream and refresh the dashboard for dates with new files."""
    if args.every:
        with dashboard.live_dashboard(
            _read_record_stream(spark, args), args.output, args.every
        ) as pipeline:
            pipeline.wait()
    else:
        serving_table = dashboard.feed_dashboard(
            _read_record_stream(spark, args), args.output
        )
        dashboard.daily_overview(serving_table.read()).orderBy(
            "event_date", ascending=False
        ).show()


def _ingest_logs(spark: SparkSession, args: Namespace) -> None:
    """Ingest valid readings from producer log files and quarantine invalid lines."""
    if args.format == "text":
        lines_df = envelope_log.stream_log_files(spark, args.source, dict(args.option))
    else:
        lines_df = stream_parquet(
            spark, args.source, "agent_log_lines", dict(args.option)
        )
    ingest.line_outcomes(*ingest.ingest_logs(lines_df, args.output, args.every)).show()


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Write each enriched delivery record once and route failed records to an error directory."""
    batches_df = stream_parquet(
        spark, args.source, "delivery_batches", dict(args.option)
    )
    ingest.deliver_enriched(batches_df, args.output, args.every)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the summary table's date partitions referenced by file notifications."""
    notifications_df = stream_parquet(
        spark, args.source, "file_notifications", dict(args.option)
    )
    source_table = CatalogTable.declare(PartitionedTable.open(spark, args.table))
    dashboard.refresh_days(notifications_df, source_table, args.output, args.every)


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Refresh a summary table's date partitions as files arrive, without external notifications."""
    table = PartitionedTable.open(spark, args.table)
    notifications_df = dashboard.stream_file_notifications(table)
    dashboard.refresh_days(
        notifications_df, CatalogTable.declare(table), args.output, args.every
    )


def _build_daily_summary(spark: SparkSession, args: Namespace) -> None:
    """Aggregate stored readings by region and day."""
    write_summary = (
        maintenance.start_summaries if args.updatable else maintenance.backfill_summary
    )
    write_summary(read_parquet(spark, args.readings, "readings"), args.output)


def _update_summary(spark: SparkSession, args: Namespace) -> None:
    """Incrementally apply new records to an updatable daily summary."""
    maintenance.update_summaries(
        read_parquet(spark, args.records, "stream_records"), args.table
    )


def _redrive(spark: SparkSession, args: Namespace) -> None:
    """Redrive quarantined readings with recoverable format errors. Stop the job writing to the quarantine first."""
    readings_table, quarantine_table = ingest.validated_tables(spark, args.folder)
    upkeep.redrive(quarantine_table, readings_table)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Move archived records past their retention period to cold storage. Stop the archive job first."""
    archive_table = CatalogTable.declare(
        ingest.archive_table(spark, args.archive), args.name
    )
    upkeep.expire(archive_table, ingest.archive_table(spark, args.cold), args.days)


def _validate_readings(spark: SparkSession, args: Namespace) -> None:
    """Publish readings that pass all quality checks and quarantine the rest for review."""
    vetting.publish_trusted(read_parquet(spark, args.readings, "readings"), args.output)


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Recompute exact daily summaries from the raw archive."""
    archive_df = ingest.archive_table(spark, args.archive).read()
    maintenance.rebuild_days(
        exports.select_day(archive_df, *args.day) if args.day else archive_df,
        args.output,
    )


def _init_history(spark: SparkSession, args: Namespace) -> None:
    """Load readings into a history table with one row per station and timestamp."""
    maintenance.start_history(
        read_parquet(spark, args.readings, "readings"), args.table
    )


def _merge_history(spark: SparkSession, args: Namespace) -> None:
    """Upsert readings from stream records into a history table."""
    records_df = read_parquet(spark, args.records, "stream_records")
    maintenance.merge_into_history(
        records_df, maintenance.history_table(spark, args.table)
    )


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Enrich delivery records and write one JSON response line per batch."""
    responses_df = enrichment.enrich_batches(
        read_parquet(spark, args.batches, "delivery_batches")
    )
    responses_df.drop("scores").write.json(args.output, ignoreNullFields=False)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write readings as log files of keyed JSON envelopes."""
    if args.every:
        ingest.publish_stream(
            stream_parquet(spark, args.readings, "readings"), args.output, args.every
        )
    else:
        envelope_log.write_envelope_log(
            read_parquet(spark, args.readings, "readings"), args.output
        )


def _register(spark: SparkSession, args: Namespace) -> None:
    """Register a date-partitioned directory and its existing partitions in the catalog."""
    CatalogTable.declare(
        PartitionedTable.open(spark, args.table), args.name
    ).recover_partitions()


def _export_day(spark: SparkSession, args: Namespace) -> None:
    """Export one day of a date-partitioned table as CSV for download."""
    df = PartitionedTable.open(spark, args.table).read()
    exports.export_result(
        exports.select_day(df, args.year, args.month, args.day), args.output
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a partitioned table's small files. Stop the job that writes to it first."""
    compaction.compact(PartitionedTable.open(spark, args.table, args.partitions)).show()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a registered query on a directory of input tables."""
    result_df = all_queries()[args.name](spark, args.data_dir, **dict(args.set))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _parse_typed_value(text: str):
    """Parse a number, date, datetime or comma-separated tuple, falling back to the original string."""
    if "," in text:
        return tuple(map(_parse_typed_value, text.split(",")))
    for parse in (int, float, date.fromisoformat, datetime.fromisoformat):
        with suppress(ValueError):
            return parse(text)
    return text


def _add_parameters(job: ArgumentParser, func: Callable) -> None:
    """Expose a function's optional parameters as ``--set NAME=VALUE``."""
    optional_params = (
        p
        for p in inspect.signature(func).parameters.values()
        if p.default is not p.empty
    )
    names = [
        parameter.name for parameter in optional_params if parameter.name != "every"
    ]

    def parse_setting(text: str) -> tuple[str, object]:
        name, value = _parse_key_value(text)
        if name not in names:
            raise ArgumentTypeError(f"unknown parameter {name!r}")
        return name, _parse_typed_value(value)

    job.set_defaults(set=[])
    if names:
        job.add_argument(
            "--set",
            type=parse_setting,
            action="append",
            metavar="NAME=VALUE",
            help=", ".join(names),
        )


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "").replace("%", "%%")


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="embergrid", description="Fire-weather jobs for sensor networks."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str,
        handler: Callable,
        *arg_names: str,
        doc_source: Callable | None = None,
    ) -> ArgumentParser:
        help_text = _get_doc_summary(doc_source or handler)
        job = subparsers.add_parser(name, help=help_text, description=help_text)
        job.set_defaults(run=handler)
        for arg_name in arg_names:
            job.add_argument(arg_name)
        return job

    def add_trigger_arg(job: ArgumentParser) -> ArgumentParser:
        job.add_argument(
            "--every",
            help="keep running, with this trigger interval, e.g. '10 seconds'",
        )
        return job

    def add_source_args(
        job: ArgumentParser, formats: Sequence[str] = streams.FORMATS
    ) -> ArgumentParser:
        job.add_argument(
            "--format", choices=formats, default=formats[0], help="format of the source"
        )
        job.add_argument(
            "--option",
            type=_parse_key_value,
            action="append",
            default=[],
            help="KEY=VALUE for the reader",
        )
        return job

    for name, job in _RECORD_JOBS.items():
        job_parser = add_command(
            name, partial(_run_record_job, job), "source", "output", doc_source=job
        )
        _add_parameters(add_trigger_arg(add_source_args(job_parser)), job)
    add_trigger_arg(
        add_source_args(
            add_command(
                "above-baseline", _flag_above_baseline, "source", "history", "output"
            )
        )
    )
    add_trigger_arg(
        add_source_args(add_command("dashboard", _run_dashboard, "source", "output"))
    )
    add_trigger_arg(
        add_source_args(
            add_command("ingest-logs", _ingest_logs, "source", "output"),
            ["text", "parquet"],
        )
    )
    add_trigger_arg(
        add_source_args(
            add_command("deliver", _deliver, "source", "output"), ["parquet"]
        )
    )
    add_trigger_arg(
        add_source_args(
            add_command("refresh", _refresh, "source", "table", "output"), ["parquet"]
        )
    )
    add_trigger_arg(add_command("serve", _serve, "table", "output"))
    add_command(
        "daily-summary", _build_daily_summary, "readings", "output"
    ).add_argument(
        "--updatable",
        action="store_true",
        help="also file the readings by date, for update-summary",
    )
    add_command("update-summary", _update_summary, "records", "table")
    add_command("redrive", _redrive, "folder")
    expire_parser = add_command("expire", _expire, "archive", "cold")
    expire_parser.add_argument(
        "--days", type=int, required=True, help="how many arrival dates stay"
    )
    expire_parser.add_argument("--name", help="the archive's name in the catalog")
    add_command("vet", _validate_readings, "readings", "output")
    add_command("rebuild", _rebuild, "archive", "output").add_argument(
        "--day", nargs=3, metavar=("YEAR", "MONTH", "DAY"), help="rebuild only this day"
    )
    add_command("start-history", _init_history, "readings", "table")
    add_command("merge-history", _merge_history, "records", "table")
    add_command("enrich", _enrich, "batches", "output")
    add_trigger_arg(add_command("publish", _publish, "readings", "output"))
    add_command("register", _register, "table", "name")
    add_command("export-day", _export_day, "table", "year", "month", "day", "output")
    add_command("compact", _compact, "table").add_argument(
        "--partitions",
        default=DATE_PARTITION_SCHEMA,
        help="partition columns and types (default: %(default)s)",
    )

    query_subparsers = add_command("query", _query).add_subparsers(
        required=True, dest="name", metavar="NAME"
    )
    for name, query in all_queries().items():
        query_parser = query_subparsers.add_parser(name, help=_get_doc_summary(query))
        query_parser.add_argument("data_dir")
        query_parser.add_argument(
            "--output", help="write Parquet to this new folder instead of printing"
        )
        _add_parameters(query_parser, query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("embergrid").setLevel(logging.INFO)
    args.run(build_session(), args)
