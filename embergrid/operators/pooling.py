"""A unified view of the four reading sources, which overlap but are each incomplete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.operators.enrichment import explode_delivered_records
from embergrid.operators.readings import (
    MEASURES,
    READING_COLUMNS,
    STATION,
    filter_valid,
    parse_readings,
    prepare_station_readings,
    unwrap_envelopes,
    with_ffwi,
)
from embergrid.operators.regions import aggregate_by_region


def union_distinct_readings(
    history: DataFrame, records: DataFrame, log_lines: DataFrame, batches: DataFrame
) -> DataFrame:
    """Union the valid readings that have a position and event time, adding an ``in_history`` flag.

    Readings are deduplicated on their parsed values, regardless of source formatting.
    """
    payloads = (
        records.select("payload")
        .union(unwrap_envelopes(log_lines).select("payload"))
        .union(explode_delivered_records(batches).select("payload"))
    )
    combined = history.select(*READING_COLUMNS, F.lit(True).alias("in_history")).union(
        parse_readings(payloads).select(*READING_COLUMNS, F.lit(False))
    )
    return (
        prepare_station_readings(filter_valid(combined))
        .groupBy("event_time", *STATION, *MEASURES)
        .agg(F.bool_or("in_history").alias("in_history"))
    )


def summarise_combined_daily_risk(combined_readings: DataFrame) -> DataFrame:
    """Compute the mean index and count the readings missing from history, per region and day."""
    return aggregate_by_region(
        with_ffwi(combined_readings),
        [clock.utc_date("event_time").alias("event_date")],
        F.count("*").alias("reading_count"),
        F.count_if(~F.col("in_history")).alias("not_in_history"),
        F.avg("ffwi").alias("mean_ffwi"),
    )
