"""A journal of a job's intermediate rows, partitioned by arrival time, for recomputing results later."""

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.sources import files
from embergrid.sources.partitioned import HIVE_DEFAULT_PARTITION, PartitionedTable
from embergrid.streaming.runner import MicroBatch

# A micro-batch covering more hours than this is a backlog, and is partitioned by day to avoid small files.
_LIVE_HOURS = 3


class ArrivalStats(NamedTuple):
    """A micro-batch's record count, min and max arrival time in microseconds, and distinct epoch hours."""

    records: int
    first: int
    last: int
    hours: list[int]


def get_arrival_stats(records: DataFrame) -> ArrivalStats | None:
    """Return arrival time statistics, or ``None`` if there are no records."""
    micros = F.unix_micros("arrival_time")
    hours = F.collect_set(clock.slot("arrival_time", clock.HOUR))
    stats = ArrivalStats(
        *records.agg(F.count("*"), F.min(micros), F.max(micros), hours).first()
    )
    return stats if stats.records else None


def hours_between(first_micros: int, last_micros: int) -> range:
    """Return the inclusive range of epoch hours between two timestamps."""
    micros_per_hour = clock.HOUR * clock.MICROS_PER_SECOND
    return range(first_micros // micros_per_hour, last_micros // micros_per_hour + 1)


class Journal:
    """A table under ``output`` with the given ``schema``, partitioned by the day and hour of ``time``."""

    def __init__(
        self, spark: SparkSession, output: str, schema: str, time: str
    ) -> None:
        schema = f"{schema}, micro_batch bigint, epoch_day bigint, epoch_hour bigint"
        partition_columns = ["epoch_day", "epoch_hour"]
        self._table = PartitionedTable(
            spark, f"{output}/_journal", schema, partition_columns, rebalance=False
        )
        self._time = time

    def add(
        self, batch: MicroBatch, entries_df: DataFrame, hours: Collection[int]
    ) -> None:
        """Write a micro-batch's entries, replacing any left by a previous attempt."""
        epoch_hour = (
            clock.slot(self._time, clock.HOUR)
            if len(hours) <= _LIVE_HOURS
            else F.lit(None)
        )
        entries_df = entries_df.withColumns(
            {
                "micro_batch": F.lit(batch.number).cast("long"),
                "epoch_day": clock.slot(self._time, clock.DAY),
                "epoch_hour": epoch_hour.cast("long"),
            }
        )
        is_current_batch = F.col("micro_batch") == batch.number
        if (
            batch.maybe_replayed
            and not self.read(hours).filter(is_current_batch).isEmpty()
        ):
            self._table.merge(
                entries_df,
                lambda existing_df, new_df: existing_df.filter(
                    ~is_current_batch
                ).unionByName(new_df),
            )
        else:
            self._table.append(entries_df)

    def read(self, hours: Iterable[int]) -> DataFrame:
        """Read the partitions that may contain these hours, listing only the matching day directories."""
        table = self._table
        table.recover()
        candidate_partitions = {
            _partition(hour, value)
            for hour in hours
            for value in (hour, HIVE_DEFAULT_PARTITION)
        }
        day_dirs = {name.partition("/")[0] for name in candidate_partitions}
        existing_partitions = {
            f"{day}/{name}"
            for day in day_dirs
            for name in files.children(table.spark, f"{table.path}/{day}")
        }
        return table.read(sorted(candidate_partitions & existing_partitions))

    def compact(self, hour: int) -> None:
        """Compact a completed hour's files (one per trigger), sorting the rows by time."""
        if partitions := self._table.stored([_partition(hour, hour)]):
            self._table.rewrite(
                self._table.read(partitions), lambda df: df.orderBy(self._time)
            )


def _partition(hour: int, partition_value: int | str) -> str:
    return f"epoch_day={hour // 24}/epoch_hour={partition_value}"
