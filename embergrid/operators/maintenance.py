"""Idempotent batch jobs that build and maintain the stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.operators.readings import (
    MEASURES,
    STATION,
    filter_valid,
    parse_readings,
    prepare_station_readings,
    prepare_valid_readings,
)
from embergrid.operators.regions import CENTRE, with_centre
from embergrid.operators.summary import (
    SUMMARY_KEY,
    SUMMARY_SCHEMA,
    daily_summary,
    region_summary,
)
from embergrid.scaling.joins import look_up
from embergrid.scaling.workspace import materialise
from embergrid.session import settings
from embergrid.sources import files
from embergrid.sources.partitioned import PartitionedTable

_SUMMARY_INPUT_COLUMNS = ("event_date", *STATION, *MEASURES, "ffwi")
_HISTORY_KEY = ("event_time", "event_date", *STATION)
# `record` identifies the stream record that last wrote the row; `replaced` holds its pre-stream values.
_HISTORY_SCHEMA = (
    "event_time timestamp, latitude double, longitude double, "
    "temperature double, humidity double, wind_speed double, change string, "
    "record struct<arrival_time timestamp, sequence_no bigint>, "
    "replaced struct<temperature double, humidity double, wind_speed double>, event_date date"
)


def summary_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the daily summary table at ``path``."""
    return PartitionedTable(spark, path, SUMMARY_SCHEMA)


def history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the history table at ``path``, which holds one valid reading per station and event time."""
    return PartitionedTable(spark, path, _HISTORY_SCHEMA, ["event_date"])


def backfill_summary(readings: DataFrame, output: str) -> PartitionedTable:
    """Write the daily summary of raw readings, overwriting the date partitions they cover."""
    table = summary_table(readings.sparkSession, output)
    table.replace_partitions(daily_summary(readings))
    return table


def rebuild_days(archive: DataFrame, output: str) -> PartitionedTable:
    """Overwrite summary partitions with full-day aggregates recomputed from archived records.

    To rebuild only some days, filter the archive on its partition columns.
    """
    readings = prepare_valid_readings(parse_readings(archive.select("payload")))
    table = PartitionedTable(
        archive.sparkSession, output, f"{SUMMARY_SCHEMA}, reading_count bigint"
    )
    # Parsing costs far more than opening files, so balance tasks by bytes rather than by file count.
    with settings(archive.sparkSession, {"spark.sql.files.openCostInBytes": "64k"}):
        parsed = materialise(readings.select(*_SUMMARY_INPUT_COLUMNS))
    table.replace_partitions(region_summary(parsed))
    return table


def _get_summary_source_tables(
    spark: SparkSession, output: str
) -> tuple[PartitionedTable, PartitionedTable]:
    """Return an incremental summary's date-partitioned sources: initial readings and later arrivals."""
    schema = ", ".join(
        [*(f"{name} double" for name in _SUMMARY_INPUT_COLUMNS[1:]), "event_date date"]
    )
    return (
        PartitionedTable(spark, f"{output}/_history", schema, ["event_date"]),
        PartitionedTable(
            spark,
            f"{output}/_arrivals",
            f"sequence_no bigint, {schema}",
            ["event_date"],
        ),
    )


def start_summaries(readings: DataFrame, output: str) -> PartitionedTable:
    """Write a summary like :func:`backfill_summary`, storing readings by date for incremental updates."""
    history, _ = _get_summary_source_tables(readings.sparkSession, output)
    files.create_folder(history.spark, history.path)
    history.replace_partitions(prepare_valid_readings(readings))
    table = summary_table(history.spark, output)
    table.replace_partitions(region_summary(history.read()))
    return table


def update_summaries(records: DataFrame, output: str) -> DataFrame:
    """Incrementally update a summary created by :func:`start_summaries` with new stream ``records``.

    New readings are stored alongside earlier ones and deduplicated on ``sequence_no``, so updates
    are cumulative and idempotent. Medians cannot be merged, so each region-day with a new reading
    is recomputed. Only the affected date partitions are read and rewritten. Returns the full
    stored table, with each row's ``new_readings`` and ``change`` since the initial load.
    """
    history, arrivals = _get_summary_source_tables(records.sparkSession, output)
    if not files.exists(history.spark, history.path):
        raise FileNotFoundError(
            f"the summary in {output} was not started as an updatable one"
        )
    incoming = materialise(
        prepare_valid_readings(parse_readings(records)).select(*arrivals.columns)
    )
    arrivals.insert_missing(incoming, ["sequence_no"])

    dates = arrivals.partitions_of(incoming)
    join_keys = [*CENTRE, "event_date"]
    combined = with_centre(
        arrivals.read(dates).unionByName(history.read(dates), allowMissingColumns=True)
    )
    readings = materialise(
        look_up(
            combined, with_centre(incoming).select(*join_keys).distinct(), join_keys
        )
    )
    all_new = F.count("sequence_no") == F.count("*")
    updates = region_summary(
        readings,
        aggregates=[
            F.count("sequence_no").alias("new_readings"),
            F.when(all_new, "inserted").otherwise("updated").alias("change"),
        ],
    )
    table = PartitionedTable(
        history.spark, output, f"{SUMMARY_SCHEMA}, new_readings bigint, change string"
    )
    table.upsert(updates, SUMMARY_KEY)
    return table.read().fillna({"new_readings": 0, "change": "kept"})


def start_history(readings: DataFrame, output: str) -> PartitionedTable:
    """Load raw readings into a history table, deduplicating on station and event time.

    Among duplicates, the row with the greatest (temperature, humidity, wind_speed) is kept.
    """
    table = history_table(readings.sparkSession, output)
    null_version = F.lit(None).cast(
        "struct<arrival_time timestamp, sequence_no bigint>"
    )
    table.merge(_to_versioned_rows(readings, null_version), _merge_latest_versions)
    return table


def merge_into_history(records: DataFrame, table: PartitionedTable) -> None:
    """Upsert the valid readings from stream records, keeping the latest arrival for each key.

    Rows are versioned by their source record, so merges are idempotent and order-independent. Date
    partitions without incoming readings are not touched.
    """
    version = F.struct("arrival_time", "sequence_no")
    table.merge(
        _to_versioned_rows(parse_readings(records), version), _merge_latest_versions
    )


def _to_versioned_rows(readings: DataFrame, version: Column) -> DataFrame:
    station_readings = prepare_station_readings(filter_valid(readings))
    return station_readings.select(*_HISTORY_KEY, *MEASURES, version.alias("record"))


def _merge_latest_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    measures = F.struct(*MEASURES)
    from_stream = F.isnotnull("record")
    change_type = (
        F.when(F.isnull("original"), "inserted")
        .when(F.col("original") != measures, "updated")
        .otherwise("kept")
    )
    return (
        stored.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*_HISTORY_KEY)
        .agg(
            F.max(F.struct("record", *MEASURES)).alias("latest"),
            F.max(F.when(from_stream, F.col("replaced")).otherwise(measures)).alias(
                "original"
            ),
        )
        .select(*_HISTORY_KEY, "latest.*", "original")
        .withColumns(
            {"change": change_type, "replaced": F.when(from_stream, F.col("original"))}
        )
    )
