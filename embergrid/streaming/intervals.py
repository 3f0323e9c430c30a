"""The main job: exact aggregates per 10-second arrival interval, regardless of micro-batch boundaries.

A micro-batch can end in the middle of an interval, and partial medians cannot be merged. The
aggregation inputs are therefore written to a journal first, and results are computed from the
journal. An interval is appended once it closes. If late records arrive for it, only that interval
is recomputed and its rows are upserted.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.operators import summary
from embergrid.operators.summary import BATCH_SECONDS, BATCH_SUMMARY_SCHEMA, SUMMARY_KEY
from embergrid.scaling.joins import broadcast_if_small
from embergrid.scaling.workspace import materialise_with_metrics, empty_dataframe
from embergrid.sources.partitioned import PartitionedTable
from embergrid.sources.tables import SCHEMAS
from embergrid.streaming.journal import (
    ArrivalStats,
    Journal,
    get_arrival_stats,
    hours_between,
)
from embergrid.streaming.runner import CommitLog, MicroBatch, run_batches

log = logging.getLogger(__name__)

# The only input columns these jobs read.
RECORD_COLUMNS = ("arrival_time", "payload")

_INTERVAL_MICROS = BATCH_SECONDS * clock.MICROS_PER_SECOND
# Intervals are indexed from the epoch; this sentinel precedes every real interval.
_MIN_INTERVAL = -(1 << 62)
_INITIAL_STATE = {"newest": _MIN_INTERVAL, "written": _MIN_INTERVAL}


@dataclass
class IntervalJob:
    """Computes and writes ``summarise(prepare(records))`` for each interval.

    Each commit log entry records the ``newest`` interval seen so far and the last one ``written``,
    along with ``records_in``, ``rows_out`` and the ``partitions`` that received new files.
    """

    table: PartitionedTable
    key: Sequence[str]
    prepare: Callable[[DataFrame], DataFrame]
    summarise: Callable[[DataFrame], DataFrame]
    hold_back: int

    def __post_init__(self) -> None:
        spark, output = self.table.spark, self.table.path
        entry_schema = self.prepare(
            empty_dataframe(spark, SCHEMAS["stream_records"])
        ).dtypes
        self._journal = Journal(
            spark, output, ", ".join(map(" ".join, entry_schema)), "batch_start"
        )
        self._ledger = CommitLog(spark, output)
        # A previous run may have written any interval it saw.
        self._seen_before_run = self._note(self._ledger.last_number())["newest"]

    def run(self, records: DataFrame, every: str | None) -> PartitionedTable:
        """Process a stream until it ends or is stopped, then flush held-back intervals."""
        run_batches(
            records.select(*RECORD_COLUMNS), self.handle, self.table.path, every
        )
        self._write_held_back()
        return self.table

    def handle(self, batch: MicroBatch) -> dict:
        """Process a micro-batch unless it is already committed, and return its commit log entry."""
        if commit := self._ledger.get(batch.number):
            return commit
        commit = {
            **self._note(batch.number - 1),
            "records_in": 0,
            "rows_out": 0,
            "partitions": [],
        }
        if arrival_stats := get_arrival_stats(batch.rows):
            commit |= self._take_in(batch, arrival_stats, commit)
        self._ledger.put(batch.number, commit)
        log.info(
            "micro-batch %d: %d records in, %d rows out",
            batch.number,
            commit["records_in"],
            commit["rows_out"],
        )
        return commit

    def _note(self, batch_id: int) -> dict:
        return (
            self._ledger.get(f"{batch_id}-flushed")
            or self._ledger.get(batch_id)
            or _INITIAL_STATE
        )

    def _take_in(
        self, batch: MicroBatch, arrival_stats: ArrivalStats, prev_state: dict
    ) -> dict:
        self._journal.add(batch, self.prepare(batch.rows), arrival_stats.hours)
        first_interval = min(
            arrival_stats.first // _INTERVAL_MICROS, prev_state["written"] + 1
        )
        latest_interval = max(
            prev_state["newest"], arrival_stats.last // _INTERVAL_MICROS
        )
        last_closed = max(prev_state["written"], latest_interval - self.hold_back)
        spanned_hours = _interval_hours(prev_state["newest"], latest_interval)
        if spanned_hours[0] < spanned_hours[-1]:
            self._journal.compact(spanned_hours[0])

        entries_df = self._journal.read(
            {
                *arrival_stats.hours,
                *_interval_hours(prev_state["written"] + 1, prev_state["newest"]),
            }
        )
        ready_df = entries_df.filter(
            _in_interval_range(prev_state["written"] + 1, last_closed)
        )
        if first_interval <= prev_state["written"]:
            closed_df = entries_df.filter(
                _in_interval_range(first_interval, prev_state["written"])
            )
            reopened_df = (
                closed_df.filter(F.col("micro_batch") == batch.number)
                .select("batch_start")
                .distinct()
            )
            ready_df = ready_df.unionByName(
                closed_df.join(
                    broadcast_if_small(reopened_df), "batch_start", "left_semi"
                )
            )
        may_be_stored = batch.maybe_replayed or first_interval <= max(
            prev_state["written"], self._seen_before_run
        )
        write_stats = (
            self._write(batch.number, ready_df, may_be_stored)
            if first_interval <= last_closed
            else {}
        )
        return {
            "newest": latest_interval,
            "written": last_closed,
            "records_in": arrival_stats.records,
            **write_stats,
        }

    def _write(self, batch_id: int, entries_df: DataFrame, may_be_stored: bool) -> dict:
        """Aggregate journal entries, write the results, and return their row count and partitions."""
        result_df = self.summarise(entries_df).withColumn(
            "micro_batch", F.lit(batch_id).cast("long")
        )
        partition_names = F.concat_ws(" ", F.collect_set(self.table.partition_name()))
        result_df, metrics = materialise_with_metrics(
            result_df, n=F.count("*"), names=partition_names
        )
        if may_be_stored:
            self.table.upsert(result_df, self.key)
        else:
            self.table.append(result_df)
        return {
            "rows_out": metrics["n"],
            "partitions": sorted(metrics["names"].split()),
        }

    def _write_held_back(self) -> None:
        batch_id = self._ledger.last_number()
        last_commit = self._note(batch_id)
        if last_commit["written"] < last_commit["newest"]:
            pending_range = last_commit["written"] + 1, last_commit["newest"]
            entries_df = self._journal.read(_interval_hours(*pending_range)).filter(
                _in_interval_range(*pending_range)
            )
            write_stats = self._write(batch_id, entries_df, may_be_stored=True)
            commit = {
                **last_commit,
                "written": last_commit["newest"],
                "records_in": 0,
                **write_stats,
            }
            self._ledger.put(f"{batch_id}-flushed", commit)
            log.info("end of run: %d rows out", commit["rows_out"])


def _interval_hours(first: int, last: int) -> range:
    return (
        hours_between(first * _INTERVAL_MICROS, last * _INTERVAL_MICROS)
        if first <= last
        else range(0)
    )


def _in_interval_range(first: int, last: int) -> Column:
    """Build a predicate for an inclusive interval range that can be pushed down to skip files."""
    within_upper_bound = F.col("batch_start") <= clock.timestamp_literal(
        last * _INTERVAL_MICROS
    )
    if first == _MIN_INTERVAL + 1:
        return within_upper_bound
    return within_upper_bound & (
        F.col("batch_start") >= clock.timestamp_literal(first * _INTERVAL_MICROS)
    )


def batch_summary_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the main job's output table: the summary columns plus ``reading_count`` and ``micro_batch``."""
    schema = f"{BATCH_SUMMARY_SCHEMA}, reading_count bigint, micro_batch bigint"
    return PartitionedTable(spark, output, schema)


def summary_job(spark: SparkSession, output: str, hold_back: int) -> IntervalJob:
    """Build the job that :func:`summarise_stream` runs."""
    table = batch_summary_table(spark, output)
    key_columns = ["batch_start", *SUMMARY_KEY]
    return IntervalJob(
        table, key_columns, summary.batch_readings, summary.batch_summary, hold_back
    )


def summarise_stream(
    records: DataFrame, output: str, every: str | None = None, hold_back: int = 1
) -> PartitionedTable:
    """Append the regional summary of each 10-second interval to a table in ``output``.

    The latest ``hold_back`` intervals are deferred until later records arrive or the run ends. This
    only avoids rewriting rows and does not affect results. Use 0 when one micro-batch reads all input.
    """
    return summary_job(records.sparkSession, output, hold_back).run(records, every)


def count_batches(
    records: DataFrame, output: str, every: str | None = None, hold_back: int = 1
) -> PartitionedTable:
    """Write the input record, valid reading and summary row counts for each interval of the main job."""

    def compute_totals(counts_df: DataFrame) -> DataFrame:
        return summary.batch_totals(counts_df).withColumn(
            "arrival_date", clock.utc_date("batch_start")
        )

    schema = (
        "batch_start timestamp, records_in bigint, valid_readings bigint, summary_rows bigint, "
        "arrival_date date"
    )
    table = PartitionedTable(records.sparkSession, output, schema, ["arrival_date"])
    return IntervalJob(
        table, ["batch_start"], summary.batch_tallies, compute_totals, hold_back
    ).run(records, every)
