"""Queries that parse, filter, score and publish readings, and assign them to regions and dates."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.functions.clock import DATE_PARTS
from embergrid.functions.fire_index import register_ffwi
from embergrid.operators.readings import (
    READING_COLUMNS,
    STATION,
    filter_valid,
    parse_readings,
    with_date_parts,
    with_event_time,
    with_ffwi,
    with_region,
)
from embergrid.scaling.workspace import new_temp_path
from embergrid.sources.envelope_log import read_envelope_log, write_envelope_log
from embergrid.sources.tables import load

RISK_BY_BAND_SQL = """
SELECT CAST(10 * floor(temperature / 10) AS INT) AS temperature_band,
       CAST(10 * floor(humidity / 10) AS INT) AS humidity_band,
       count(*) AS reading_count,
       count(score) AS scored,
       avg(score) AS mean_ffwi,
       max(score) AS max_ffwi
FROM (SELECT temperature, humidity, ffwi(temperature, humidity, wind_speed) AS score FROM {valid})
GROUP BY ALL
"""


def parse_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stream record into six typed reading fields and flag malformed payloads."""
    parsed = parse_readings(load(spark, data_dir, "stream_records"))
    return parsed.select("sequence_no", "malformed", *READING_COLUMNS)


def filter_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose three measures are all within their valid ranges."""
    return filter_valid(load(spark, data_dir, "readings"))


def score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fire-weather index (FFWI) to every reading, including invalid ones."""
    return with_ffwi(load(spark, data_dir, "readings"))


def assign_region_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each reading's region, event time and date partition."""
    enriched = with_date_parts(
        with_event_time(with_region(load(spark, data_dir, "readings")))
    )
    return enriched.select(
        "timestamp_text", *STATION, "region", "event_time", *DATE_PARTS
    )


def sql_fire_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk by temperature and humidity band using the registered ``ffwi`` SQL function."""
    register_ffwi(spark)
    return spark.sql(RISK_BY_BAND_SQL, valid=filter_valid_readings(spark, data_dir))


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all readings as a log of keyed envelopes, then read the envelopes back and parse their payloads."""
    output_path = new_temp_path(spark, "published")
    write_envelope_log(load(spark, data_dir, "readings"), output_path, compressed=True)
    return parse_readings(read_envelope_log(spark, output_path), "Data").drop(
        "malformed"
    )
