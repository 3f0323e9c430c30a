"""Jobs whose output rows can be updated by later records, regardless of micro-batch order.

Spark's stateful operators shuffle all rows for a key to one task, so a hot station or region causes
skew, and they evict state older than the watermark. Here, each step is an ordinary DataFrame query
over the new records and the existing rows they can affect.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.scaling.workspace import empty_dataframe
from embergrid.sources.files import ManagedFolder
from embergrid.sources.partitioned import PartitionedTable
from embergrid.streaming.journal import ArrivalStats, get_arrival_stats
from embergrid.streaming.runner import CommitLog, MicroBatch, run_batches


class TriggerInput(NamedTuple):
    """A step's input: the new records and the state ``carried`` over from the previous step.

    ``before`` and ``now`` are the latest arrival times in microseconds, excluding and including this
    micro-batch. Neither depends on wall-clock time.
    """

    batch: MicroBatch
    arrivals: ArrivalStats
    carried: DataFrame | None
    before: int | None
    now: int


class Revision(NamedTuple):
    """A step's result: existing rows (``stored``), replacements (``wanted``) and next state (``carry``)."""

    stored: DataFrame
    wanted: DataFrame
    carry: DataFrame | None = None


@dataclass
class RevisingJob:
    """Merges the revision that ``step`` computes for each micro-batch into ``table`` on ``key``.

    Only changed rows are written. The change set is persisted before it is applied, so a restart
    replays the same changes instead of recomputing them from a partially updated table.
    """

    table: PartitionedTable
    key: Sequence[str]
    step: Callable[[TriggerInput], Revision]
    carry_schema: str | None = None

    def __post_init__(self) -> None:
        self._ledger = CommitLog(self.table.spark, self.table.path)
        self._snapshots = f"{self.table.path}/_state"
        self._full_key = [*self.key, *self.table.partition_by]
        self._last_made: ManagedFolder | None = None

    def run(self, records: DataFrame, every: str | None) -> PartitionedTable:
        """Process a stream until it ends or is stopped."""
        run_batches(records, self._handle, self.table.path, every)
        return self.table

    def _handle(self, batch: MicroBatch) -> None:
        commit = self._ledger.get(batch.number) or self._derive(batch)
        if commit["has_records"]:
            reader = self.table.spark.read.schema(
                f"{self.table.schema}, withdrawn boolean"
            )
            self.table.revise(
                reader.parquet(f"{self._snapshots}/{commit['snapshot']}/changes"),
                self._full_key,
            )

    def _derive(self, batch: MicroBatch) -> dict:
        prev_commit = self._ledger.get(batch.number - 1) or {
            "snapshot": None,
            "now": None,
        }
        arrival_stats = get_arrival_stats(batch.rows)
        if not arrival_stats:
            commit = {**prev_commit, "has_records": False}
            self._ledger.put(batch.number, commit)
            return commit

        latest_arrival = (
            arrival_stats.last
            if prev_commit["now"] is None
            else max(prev_commit["now"], arrival_stats.last)
        )
        revision = self.step(
            TriggerInput(
                batch,
                arrival_stats,
                self._carried(prev_commit["snapshot"]),
                prev_commit["now"],
                latest_arrival,
            )
        )
        snapshot = ManagedFolder(self.table.spark, self._snapshots)
        self._changes(revision).write.parquet(f"{snapshot.path}/changes")
        if self.carry_schema:
            revision.carry.write.parquet(f"{snapshot.path}/carried")
        commit = {"snapshot": snapshot.name, "now": latest_arrival, "has_records": True}
        self._ledger.put(batch.number, commit)
        if self._last_made:
            self._last_made.remove()
        self._last_made = snapshot
        return commit

    def _carried(self, snapshot_name: str | None) -> DataFrame | None:
        if not self.carry_schema:
            return None
        if not snapshot_name:
            return empty_dataframe(self.table.spark, self.carry_schema)
        return self.table.spark.read.schema(self.carry_schema).parquet(
            f"{self._snapshots}/{snapshot_name}/carried"
        )

    def _changes(self, revision: Revision) -> DataFrame:
        old_df, new_df = (
            df.select(
                F.struct(*self._full_key).alias("key"),
                F.struct(*self.table.columns).alias(name),
            )
            for name, df in (("old", revision.stored), ("new", revision.wanted))
        )
        return (
            old_df.join(new_df, "key", "full")
            .filter(~F.col("old").eqNullSafe(F.col("new")))
            .select(
                F.coalesce("new", "old").alias("row"),
                F.isnull("new").alias("withdrawn"),
            )
            .select("row.*", "withdrawn")
        )
