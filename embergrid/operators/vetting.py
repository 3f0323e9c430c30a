"""End-to-end quality control that assigns a verdict to every stored reading."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.operators import series
from embergrid.operators.readings import (
    MEASURES,
    READING_COLUMNS,
    STATION,
    has_valid_coordinates,
    is_valid,
    with_date_parts,
    with_event_time,
    with_ffwi,
    with_region,
)
from embergrid.operators.stations import check_against_neighbours
from embergrid.scaling.joins import look_up
from embergrid.scaling.sequences import ROWS_PER_TASK, Slicing, slice_lane, slice_start
from embergrid.scaling.tasks import tasks_sized_for
from embergrid.scaling.workspace import write_and_reload
from embergrid.sources.partitioned import DATE_PARTITION_SCHEMA, PartitionedTable
from embergrid.sources.tables import SCHEMAS

VERDICTS = ("invalid", "unplaced", "superseded", "stuck", "spike", "suspect", "trusted")

_CHECKS = ("stuck", "spike", "suspect")
_COMPRESSION_OPTIONS = {"compression": "zstd"}


def with_verdicts(readings: DataFrame, slicing: Slicing | None = None) -> DataFrame:
    """Return every reading unchanged, adding ``event_date`` and the first matching verdict in :data:`VERDICTS`.

    A reading is ``unplaced`` if it lacks a valid timestamp or coordinates. Among duplicates for a
    station and time, all but the highest-sorting one are ``superseded``. The next three verdicts
    come from the stuck-sensor, spike and neighbour checks, each of which runs on all readings.

    Full reading rows are shuffled once regardless of the number of anomalies, because anomalies are
    unioned and sorted with the readings instead of joined. Each output file covers only a few dates.
    The checks and verdicts share the ``slicing`` from :func:`~embergrid.operators.series.plan_station_slicing`.
    """
    timestamped = with_event_time(readings.select(*READING_COLUMNS)).drop("event_date")
    slice_counts, slicing = (
        slicing or series.plan_station_slicing(readings)
    ).count_slices(timestamped)
    with tasks_sized_for(readings.sparkSession, slicing.n_rows):
        anomalies = write_and_reload(_detect_anomalies(readings, slicing), "findings")
    combined = slicing.cut(
        _union_all(
            timestamped,
            anomalies,
            _carry_over_anomalies(slicing.cut(anomalies), slice_counts),
        )
    )
    partitioned = _split_large_slices(combined, slice_counts).repartitionByRange(
        slicing.tasks, "_slice", "part"
    )
    classified = write_and_reload(
        _assign_verdicts_within_parts(partitioned), "verdicts", **_COMPRESSION_OPTIONS
    )
    if slicing.largest > ROWS_PER_TASK:
        classified = _deduplicate_across_parts(classified)
    return classified.select(*READING_COLUMNS, "event_date", "verdict")


def _deduplicate_across_parts(classified: DataFrame) -> DataFrame:
    """Mark duplicates across the parts of a split slice as superseded, except the highest-sorting one."""
    dedup_keys = [*STATION, "contested_time"]
    winners = (
        classified.filter(F.isnotnull("contested_time"))
        .groupBy(*dedup_keys)
        .agg(
            F.max(F.struct(*MEASURES, "part"))["part"].alias("winner"),
            F.count("*").alias("rivals"),
        )
        .filter("rivals > 1")
    )
    verdict = F.when(F.col("part") != F.col("winner"), "superseded").otherwise(
        F.col("verdict")
    )
    return look_up(classified, winners, dedup_keys, "left").select(
        *READING_COLUMNS, "event_date", verdict.alias("verdict")
    )


def _union_all(*tables: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def _detect_anomalies(readings: DataFrame, slicing: Slicing) -> DataFrame:
    """Return flagged intervals, with the start in ``event_time`` and the end in a column named after the check."""
    runs = series.find_stuck_runs(readings, slicing=slicing)
    spikes = series.find_spikes(readings, slicing=slicing)
    suspects = check_against_neighbours(readings).filter("suspect")
    midnight = (
        F.unix_date("event_date").cast("long") * clock.DAY * clock.MICROS_PER_SECOND
    )
    start, end = (
        F.timestamp_micros(midnight + offset)
        for offset in (0, clock.DAY * clock.MICROS_PER_SECOND - 1)
    )
    return _union_all(
        runs.select(
            *STATION,
            F.col("first_time").alias("event_time"),
            F.col("last_time").alias("stuck"),
        ),
        spikes.select(*STATION, "event_time", F.col("event_time").alias("spike")),
        suspects.select(*STATION, start.alias("event_time"), end.alias("suspect")),
    )


def _carry_over_anomalies(anomalies: DataFrame, slice_counts: DataFrame) -> DataFrame:
    """Repeat anomalies that extend past their slice at the start of each later slice they overlap."""
    preceding_window = (
        Window.partitionBy(*STATION)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end_times = (F.max(check).over(preceding_window).alias(check) for check in _CHECKS)
    lane = slice_lane().alias("lane")
    station_slices = look_up(
        slice_counts.select("_slice", lane),
        anomalies.select(*STATION, lane).distinct(),
        ["lane"],
    )
    return (
        _union_all(anomalies, station_slices)
        .groupBy(*STATION, "_slice")
        .agg(*(F.max(check).alias(check) for check in _CHECKS))
        .select(*STATION, slice_start().alias("event_time"), *end_times)
        .filter(F.greatest(*_CHECKS) >= F.col("event_time"))
    )


def _split_large_slices(combined: DataFrame, slice_counts: DataFrame) -> DataFrame:
    """Salt slices that are too large for one task. ``parts`` holds the part count, or null if not split.

    Each reading is assigned to one ``part``, while anomalies are replicated to all of them. Readings
    without a timestamp can go to any part. Only anomalies keep ``event_time``, because for readings
    it is cheaper to parse again than to shuffle.
    """
    part_counts = slice_counts.select(
        "_slice", F.ceil(F.col("count") / ROWS_PER_TASK).alias("parts")
    )
    n_parts = F.coalesce("parts", F.lit(1))
    salted_part = F.when(F.isnull("_slice"), F.col("salt")).otherwise(
        F.pmod("salt", n_parts)
    )
    is_reading = F.isnull(F.coalesce(*_CHECKS))
    target_parts = F.when(is_reading, F.array(salted_part)).otherwise(
        F.sequence(F.lit(0), n_parts - 1)
    )
    anomaly_time = F.when(~is_reading, F.col("event_time")).alias("event_time")
    return (
        look_up(combined, part_counts.filter("parts > 1"), ["_slice"], "left")
        # Hashing the partition ID spreads identical rows; unlike a random salt, it is stable across retries.
        .withColumn("salt", F.hash(F.spark_partition_id(), *READING_COLUMNS)).select(
            *READING_COLUMNS,
            anomaly_time,
            *_CHECKS,
            "_slice",
            "parts",
            F.explode(target_parts).alias("part"),
        )
    )


def _assign_verdicts_within_parts(combined: DataFrame) -> DataFrame:
    """Assign verdicts per part. A reading with a ``contested_time`` may still be superseded across parts."""
    has_time_and_position = F.isnotnull("event_time") & has_valid_coordinates()
    defect = F.when(~is_valid().eqNullSafe(True), "invalid").when(
        ~has_time_and_position.eqNullSafe(True), "unplaced"
    )
    event_time = F.col("event_time")
    valid_time = F.when(F.isnull("defect"), event_time)
    # For equal timestamps, anomalies sort first, followed by valid readings in descending order.
    station_window = Window.partitionBy("_slice", "part", *STATION).orderBy(
        event_time, "is_reading", "defect", *map(F.desc, (*MEASURES, "timestamp_text"))
    )
    running_window = station_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    check_verdict = F.when(
        F.lag(valid_time).over(station_window) == event_time, "superseded"
    )
    for check in _CHECKS:
        check_verdict = check_verdict.when(
            F.max(check).over(running_window) >= event_time, check
        )
    contested_time = F.when(
        F.isnotnull("parts") & (F.col("verdict") != "superseded"), valid_time
    )
    return (
        combined.withColumn(
            "event_time", F.coalesce(event_time, clock.event_time("timestamp_text"))
        )
        .withColumns({"is_reading": F.isnull(F.coalesce(*_CHECKS)), "defect": defect})
        .withColumn("verdict", F.coalesce("defect", check_verdict, F.lit("trusted")))
        .filter("is_reading")
        .withColumns(
            {
                "event_date": clock.utc_date("event_time"),
                "contested_time": contested_time,
            }
        )
        .select(*READING_COLUMNS, "event_date", "verdict", "part", "contested_time")
    )


def publish_trusted(
    readings: DataFrame, output: str
) -> tuple[PartitionedTable, PartitionedTable]:
    """Write trusted readings to ``output/trusted`` and all others to ``output/review``.

    A rerun overwrites the date partitions it writes.
    """
    spark = readings.sparkSession
    schema = f"verdict string, {SCHEMAS['readings']}, region string, ffwi double, {DATE_PARTITION_SCHEMA}"
    trusted, review = (
        PartitionedTable(
            spark,
            path,
            schema,
            rebalance=False,
            shrinks=True,
            file_options=_COMPRESSION_OPTIONS,
        )
        for path in (f"{output}/trusted", f"{output}/review")
    )
    slicing = series.plan_station_slicing(readings)
    classified = with_date_parts(
        with_ffwi(with_region(with_verdicts(readings, slicing)))
    )
    is_trusted = F.col("verdict") == "trusted"
    rows_by_table = {
        trusted: classified.filter(is_trusted),
        review: classified.filter(~is_trusted),
    }
    for table in rows_by_table:
        table.recover()
    has_existing_data = not all(table.is_empty() for table in rows_by_table)
    with tasks_sized_for(spark, slicing.n_rows):
        for table, df in rows_by_table.items():
            table.replace_partitions(df)
        if has_existing_data:
            _clear_stale_partitions(rows_by_table)
    return trusted, review


def _clear_stale_partitions(
    rows_by_table: Mapping[PartitionedTable, DataFrame],
) -> None:
    """Clear a table's existing partitions for dates that this run wrote only to the other table."""
    written_partitions = {
        table: set(table.partitions_of(df)) for table, df in rows_by_table.items()
    }
    all_partitions = set().union(*written_partitions.values())
    for table, df in rows_by_table.items():
        if stale_partitions := table.stored(
            sorted(all_partitions - written_partitions[table])
        ):
            table.shrink(stale_partitions, df.limit(0))


def vetting_report(trusted: PartitionedTable, review: PartitionedTable) -> DataFrame:
    """Report reading counts by verdict and mean FFWI before and after vetting, per region and day."""
    verdict = F.col("verdict")
    return (
        trusted.read()
        .union(review.read())
        .groupBy("region", clock.date_from_parts().alias("event_date"))
        .agg(
            *(F.count_if(verdict == name).alias(name) for name in VERDICTS),
            F.avg(F.when(verdict != "invalid", F.col("ffwi"))).alias("raw_ffwi"),
            F.avg(F.when(verdict == "trusted", F.col("ffwi"))).alias("trusted_ffwi"),
        )
    )
