"""Maintenance jobs: redrive quarantined records and move expired archive records to cold storage.

Both jobs insert rows into the destination idempotently before deleting them from the source, so an
interrupted run can be retried without data loss or duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.functions.clock import DATE_PARTS
from embergrid.functions.payloads import salvage_payload
from embergrid.operators.readings import filter_valid, with_event_time
from embergrid.scaling.workspace import materialise
from embergrid.sources.catalog import CatalogTable
from embergrid.sources.partitioned import PartitionedTable


def recover_readings(records: DataFrame) -> DataFrame:
    """Extract valid readings from malformed payloads, with ``pos`` as each reading's index in its payload."""
    exploded = records.select(
        "*", F.posexplode(salvage_payload("payload")).alias("pos", "reading")
    )
    return filter_valid(exploded.select(*records.columns, "pos", "reading.*"))


def redrive(quarantine: PartitionedTable, readings: PartitionedTable) -> DataFrame:
    """Move recoverable records from ``quarantine`` to ``readings``.

    Returns all recovered readings, including those from previous runs.
    """
    quarantine.recover()
    recovered = materialise(
        with_event_time(recover_readings(quarantine.read())).drop("payload")
    )
    readings.insert_missing(recovered, ["sequence_no", "pos"])
    if partitions := quarantine.partitions_of(recovered):
        remaining = quarantine.read(partitions).join(
            recovered.select("sequence_no"), "sequence_no", "left_anti"
        )
        quarantine.shrink(partitions, remaining)
    return readings.read().filter(F.isnotnull("pos")).drop("event_date")


def expire(archive: CatalogTable, cold: PartitionedTable, retention_days: int) -> None:
    """Move records that arrived before the archive's last ``retention_days`` days to ``cold``.

    Partitions without expired records are not rewritten. Fully expired partitions are dropped from
    the catalog and emptied; deleting their directories is left to a storage lifecycle rule.
    """
    if retention_days < 1:
        raise ValueError("the retention must be one day or more")
    table = archive.stored
    table.recover()
    day = clock.slot("arrival_time", clock.DAY)
    arrival_ranges = (
        table.read()
        .groupBy(*DATE_PARTS)
        .agg(F.min(day).alias("first"), F.max(day).alias("last"))
    )
    partitions = arrival_ranges.select(
        table.partition_name(), "first", "last"
    ).collect()
    cutoff_day = (
        max((last_day for _, _, last_day in partitions), default=0) - retention_days + 1
    )
    if affected_partitions := [
        name for name, first_day, _ in partitions if first_day < cutoff_day
    ]:
        is_expired = F.col("arrival_time") < clock.timestamp_literal(
            cutoff_day * clock.DAY * clock.MICROS_PER_SECOND
        )
        cold.insert_missing(
            table.read(affected_partitions).filter(is_expired), ["sequence_no"]
        )
        archive.drop_partitions(
            [name for name, _, last_day in partitions if last_day < cutoff_day]
        )
        table.shrink(
            affected_partitions, table.read(affected_partitions).filter(~is_expired)
        )


def retention_report(archive: DataFrame, cold: DataFrame) -> DataFrame:
    """Count the records in the archive and in cold storage per date partition."""
    retained = archive.select(*DATE_PARTS, "arrival_time")
    retained_count = F.count("arrival_time")
    moved_count = F.count_if(F.isnull("arrival_time"))
    action = (
        F.when(moved_count == 0, "untouched")
        .when(retained_count == 0, "dropped")
        .otherwise("trimmed")
    )
    return (
        retained.unionByName(cold.select(*DATE_PARTS), allowMissingColumns=True)
        .groupBy(*DATE_PARTS)
        .agg(
            retained_count.alias("records_kept"),
            moved_count.alias("records_moved"),
            F.min("arrival_time").alias("oldest_kept"),
            action.alias("action"),
        )
    )
