"""Helpers for running streaming queries with idempotent writes."""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from embergrid.sources import files, streams
from embergrid.sources.partitioned import PartitionedTable


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. Only a run's first micro-batch can be a replay of an interrupted one."""

    rows: DataFrame
    number: int
    maybe_replayed: bool

    def append_once(
        self, table: PartitionedTable, rows: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Append rows idempotently, skipping any written by a previous attempt at this micro-batch."""
        if self.maybe_replayed:
            table.insert_missing(rows, key_columns)
        else:
            table.append(rows)


BatchHandler = Callable[[MicroBatch], object]
BatchTransform = Callable[[DataFrame], DataFrame]


class CommitLog:
    """One small JSON entry per completed micro-batch, stored with the checkpoint that assigns batch IDs."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._folder = f"{output}/_checkpoint/ledger"

    def get(self, name: int | str) -> dict | None:
        """Return the entry for a name or batch ID, or ``None`` if it does not exist."""
        return (
            None
            if self._lacks(name)
            else json.loads(files.read_text(self._spark, self._path(name)))
        )

    def put(self, name: int | str, entry: dict) -> None:
        """Write an entry atomically. Entries are never modified."""
        files.write_text_atomic(self._spark, self._path(name), json.dumps(entry))

    def last_number(self) -> int:
        """Return the last committed batch ID, or -1, using exponential search to avoid a directory listing."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=self._lacks)
            - 1
        )

    def _path(self, name: int | str) -> str:
        return f"{self._folder}/{name}.json"

    def _lacks(self, name: int | str) -> bool:
        return not files.exists(self._spark, self._path(name))


def start(writer: DataStreamWriter, output: str, every: str | None) -> StreamingQuery:
    """Start a query with its checkpoint under ``output``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def await_termination(query: StreamingQuery) -> None:
    """Block until a query terminates, stopping it if interrupted."""
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()


def start_batches(
    stream_df: DataFrame,
    handler: BatchHandler,
    output: str,
    every: str | None,
    transform: BatchTransform | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``. Raw text lines are numbered first.

    ``transform`` adds columns to each row, and its result is cached while ``handler`` runs. Lines are
    then counted and numbered from that cache, so the source files are read only once.
    """
    batch_counter = count()

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with cached(transform(rows)) if transform else nullcontext(rows) as records:
            if streams.is_unnumbered_text(records):
                records = _number_batch_lines(
                    records, batch_id, CommitLog(stream_df.sparkSession, output)
                )
            handler(
                MicroBatch(records, batch_id, maybe_replayed=next(batch_counter) == 0)
            )

    return start(stream_df.writeStream.foreachBatch(process_batch), output, every)


def run_batches(
    stream_df: DataFrame,
    handler: BatchHandler,
    output: str,
    every: str | None,
    transform: BatchTransform | None = None,
) -> None:
    """Start a query with :func:`start_batches` and block until it terminates."""
    await_termination(start_batches(stream_df, handler, output, every, transform))


def _number_batch_lines(
    lines: DataFrame, batch_id: int, commit_log: CommitLog
) -> DataFrame:
    """Assign sequence numbers that continue from the previous micro-batch and are stable across replays."""
    offset = (commit_log.get(f"{batch_id - 1}-lines") or {"total": 0})["total"]
    records, total = streams.number_records(lines, offset)
    if not commit_log.get(f"{batch_id}-lines"):
        commit_log.put(f"{batch_id}-lines", {"total": total})
    return records


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch's rows while they are written to multiple tables, then unpersist them."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
