"""Ingestion audits: missing log lines, schema drift, arrival lag, resends and partition key skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions import clock, json_text
from embergrid.operators.readings import (
    MAX_DELAY,
    STATION,
    arrival_lag,
    parse_readings,
    prepare_station_readings,
    unwrap_envelopes,
    with_event_time,
)
from embergrid.scaling.quantiles import Quantile, exact_quantiles
from embergrid.scaling.workspace import materialise


def _payload_digest() -> Column:
    return F.unhex(F.sha2("payload", 256)).alias("digest")


def reconcile_logs(log_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Count the lines per log file that are unusable, missing from the stream, delivered once or duplicated.

    The join key is the payload's SHA-256 digest, which avoids shuffling payload text. Both sides
    are pre-aggregated, so a heavily duplicated payload contributes only one row per file to the join.
    """
    delivery_counts = records.groupBy(_payload_digest()).agg(
        F.count("*").alias("copies")
    )
    is_usable = F.isnotnull("digest")

    def count_lines_if(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0)).alias(name)

    return (
        unwrap_envelopes(log_lines)
        .groupBy("producer_id", "log_file", _payload_digest())
        .agg(F.count_distinct("line_no").alias("lines"))
        .join(delivery_counts, "digest", "left")
        .groupBy("producer_id", "log_file")
        .agg(
            F.sum("lines").alias("total_lines"),
            count_lines_if(~is_usable, "unusable"),
            count_lines_if(is_usable & F.isnull("copies"), "missing"),
            count_lines_if(F.col("copies") == 1, "arrived_once"),
            count_lines_if(F.col("copies") > 1, "arrived_again"),
        )
    )


def profile_payload_keys(records: DataFrame) -> DataFrame:
    """Return the record count and first and last arrival per top-level payload key and JSON type."""
    members = json_text.deduplicate_keys(
        json_text.parse_tagged_members(F.col("payload"))
    )
    return (
        records.select("arrival_time", F.inline(members))
        .groupBy(
            json_text.string_value(F.col("key")).alias("field_name"),
            json_text.json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("records"),
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
        )
    )


def profile_arrival_lag(records: DataFrame) -> DataFrame:
    """Summarise the lag between event time and arrival time, per arrival hour."""
    lags = materialise(
        with_event_time(parse_readings(records)).select(
            clock.slot_start("arrival_time", clock.HOUR).alias("arrival_hour"),
            arrival_lag().alias("lag"),
        )
    )
    lag = F.col("lag")
    return exact_quantiles(
        lags,
        ["arrival_hour"],
        [Quantile("median_lag_us", "lag", 50), Quantile("p99_lag_us", "lag", 99)],
        F.count("*").alias("records"),
        F.count_if(lag.isNull()).alias("untimed"),
        F.count_if(lag < 0).alias("early"),
        F.count_if(lag > MAX_DELAY * clock.MICROS_PER_SECOND).alias("late"),
        F.max(lag).alias("max_lag_us"),
    ).select(
        "arrival_hour",
        "records",
        "untimed",
        "early",
        "late",
        "median_lag_us",
        "p99_lag_us",
        "max_lag_us",
    )


def estimate_clock_offsets(records: DataFrame) -> DataFrame:
    """Compute each station's median arrival lag and its counts of early and late readings.

    A reading cannot arrive before it is taken, so a negative median means that the clock is fast.
    """
    lag = F.col("lag")
    lags = materialise(
        prepare_station_readings(parse_readings(records)).select(
            *STATION, arrival_lag().alias("lag")
        )
    )
    return exact_quantiles(
        lags,
        STATION,
        [Quantile("median_lag_us", "lag")],
        F.count("*").alias("records"),
        F.count_if(lag < 0).alias("early"),
        F.count_if(lag > MAX_DELAY * clock.MICROS_PER_SECOND).alias("late"),
    ).withColumn("clock_fast", F.col("median_lag_us") < 0)


def profile_resend_delays(records: DataFrame) -> DataFrame:
    """Bucket the delay from a reading's first arrival to its last exact duplicate by powers of two.

    This shows how long a consumer must retain deduplication state.
    """
    delay_minutes = clock.micros_between("first", "last") / (
        clock.MINUTE * clock.MICROS_PER_SECOND
    )
    exponent = F.length(F.bin(F.ceil(delay_minutes) - 1))
    bucket_upper_bound = (
        F.when(delay_minutes <= 1, 1).otherwise(F.pow(2, exponent)).cast("long")
    )
    return (
        prepare_station_readings(parse_readings(records))
        .groupBy(_payload_digest())
        .agg(
            F.count("*").alias("sent"),
            F.min("arrival_time").alias("first"),
            F.max("arrival_time").alias("last"),
        )
        .filter(F.col("sent") > 1)
        .groupBy(bucket_upper_bound.alias("within_minutes"))
        .agg(F.count("*").alias("payloads"), F.sum(F.col("sent") - 1).alias("resends"))
    )


def profile_partition_key_load(records: DataFrame) -> DataFrame:
    """Return each partition key's record count, share, payload bytes and peak minute (earliest on ties)."""
    total_records = records.agg(F.count("*")).scalar()
    return (
        records.groupBy(
            "partition_key",
            clock.slot_start("arrival_time", clock.MINUTE).alias("minute"),
        )
        .agg(
            F.count("*").alias("records"),
            F.sum(F.octet_length("payload")).alias("bytes"),
        )
        .groupBy("partition_key")
        .agg(
            F.sum("records").alias("records"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("payload_bytes"),
            F.min_by("minute", F.struct(-F.col("records"), "minute")).alias(
                "peak_minute"
            ),
            F.max("records").alias("peak_records"),
        )
        .select(
            "partition_key",
            "records",
            (F.col("records") / total_records).alias("share"),
            "payload_bytes",
            "peak_minute",
            "peak_records",
        )
    )
