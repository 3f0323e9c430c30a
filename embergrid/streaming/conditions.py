"""Incrementally maintained tables of current conditions. Mergeable aggregates make a watermark unnecessary.

The tables are the only state: each micro-batch reads and writes only the date partitions it affects.
"""

from collections.abc import Callable, Mapping, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.operators.readings import (
    MAX_CLOCK_LEAD,
    MEASURES,
    STATION,
    arrival_lag,
    has_index,
    has_position,
    is_timely,
    parse_readings,
    prepare_on_time_readings,
    prepare_valid_readings,
    with_date_parts,
)
from embergrid.operators.regions import aggregate_by_region
from embergrid.operators.summary import MEDIANS, SUMMARY_KEY, SUMMARY_SCHEMA
from embergrid.sources.partitioned import PartitionedTable
from embergrid.sources.tables import SCHEMAS
from embergrid.streaming.runner import MicroBatch, cached, run_batches

# The sum and count needed to merge a row's mean, and the last micro-batch applied to the row.
_MERGE_COLUMNS = "ffwi_sum double, ffwi_count bigint, micro_batch bigint"


def _additive_aggregates() -> list[Column]:
    return [
        F.count("*").alias("reading_count"),
        F.sum("ffwi").alias("ffwi_sum"),
        F.count("ffwi").alias("ffwi_count"),
    ]


def _mean_ffwi() -> Column:
    return F.try_divide("ffwi_sum", "ffwi_count")


def _upsert_metrics(
    batch: MicroBatch,
    table: PartitionedTable,
    key: Sequence[str],
    metrics: DataFrame,
    merge_fns: Mapping[str, Callable[[Column, Column], Column]],
    derived_cols: dict[str, Column],
) -> None:
    """Merge a micro-batch's :func:`_additive_aggregates` and other ``metrics`` into the existing rows.

    Rows that already include the micro-batch are left unchanged, which makes replays idempotent.
    """
    merge_fns = {
        **merge_fns,
        "reading_count": add,
        "ffwi_sum": add,
        "ffwi_count": add,
        "micro_batch": F.greatest,
    }
    already_applied = F.col("old.micro_batch") == batch.number

    def merge_column(name: str) -> Column:
        old, new = F.col("old")[name], F.col("new")[name]
        return (
            F.when(already_applied, old)
            .otherwise(F.coalesce(merge_fns[name](old, new), old, new))
            .alias(name)
        )

    def merge_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        old, new = (
            df.select(F.struct(*key).alias("key"), F.struct(*merge_fns).alias(name))
            for name, df in (("old", existing), ("new", incoming))
        )
        return (
            old.join(new, "key", "full")
            .select("key.*", *map(merge_column, merge_fns))
            .withColumns(derived_cols)
        )

    table.merge(
        metrics.withColumn("micro_batch", F.lit(batch.number).cast("long")), merge_rows
    )


def keep_daily_summary(
    records: DataFrame, output: str, every: str | None = None, accuracy: int = 1000
) -> PartitionedTable:
    """Maintain one summary row per region and day, however late the readings arrive.

    Each row holds a KLL sketch per measure. Medians are exact up to ``accuracy`` readings, and
    have a normalised rank error of about ``3 / accuracy`` beyond that.
    """
    sketch_cols = {median: f"{median.column}_sketch" for median in MEDIANS}
    sketch_schema = ", ".join(f"{name} binary" for name in sketch_cols.values())
    schema = (
        f"{SUMMARY_SCHEMA}, reading_count bigint, {_MERGE_COLUMNS}, {sketch_schema}"
    )
    table = PartitionedTable(records.sparkSession, output, schema)

    def process_batch(batch: MicroBatch) -> None:
        daily_metrics = aggregate_by_region(
            prepare_valid_readings(parse_readings(batch.rows)),
            ["event_date"],
            *_additive_aggregates(),
            *(
                F.kll_sketch_agg_double(m.column, accuracy).alias(name)
                for m, name in sketch_cols.items()
            ),
        )
        medians = {
            m.name: F.kll_sketch_get_quantile_double(name, F.lit(0.5))
            for m, name in sketch_cols.items()
        }
        merge_fns = dict.fromkeys(sketch_cols.values(), F.kll_sketch_merge_double)
        derived_cols = {**medians, "AverageFFWI": _mean_ffwi()}
        _upsert_metrics(
            batch,
            table,
            SUMMARY_KEY,
            with_date_parts(daily_metrics),
            merge_fns,
            derived_cols,
        )

    run_batches(records.select("payload"), process_batch, output, every)
    return table


def _aggregate_by_window(
    readings: DataFrame, window: Column, start_col: str, *aggregates: Column
) -> DataFrame:
    window_start = F.col("window.start")
    window_metrics = aggregate_by_region(
        readings, [window], *_additive_aggregates(), *aggregates
    )
    return window_metrics.withColumns(
        {start_col: window_start, "event_date": clock.utc_date(window_start)}
    )


def keep_hourly_conditions(
    records: DataFrame, output: str, every: str | None = None
) -> tuple[PartitionedTable, PartitionedTable]:
    """Maintain one row per region and event-time hour in ``output/hours``.

    Valid readings that are too late, too early or missing a timestamp go to ``output/untimely``.
    """
    spark = records.sparkSession
    hourly_table = PartitionedTable(
        spark,
        f"{output}/hours",
        "region string, hour_start timestamp, reading_count bigint, max_temperature double, "
        f"min_humidity double, max_wind_speed double, mean_ffwi double, {_MERGE_COLUMNS}, event_date date",
        ["event_date"],
    )
    untimely_table = PartitionedTable(
        spark,
        f"{output}/untimely",
        f"sequence_no bigint, arrival_time timestamp, {SCHEMAS['readings']}, arrival_date date",
        ["arrival_date"],
    )
    key = ["hour_start", "region", "event_date"]
    merge_fns = {
        "max_temperature": F.greatest,
        "min_humidity": F.least,
        "max_wind_speed": F.greatest,
    }

    def process_batch(batch: MicroBatch) -> None:
        with cached(
            prepare_valid_readings(parse_readings(batch.rows)).drop("payload")
        ) as readings:
            metrics = _aggregate_by_window(
                readings.filter(is_timely() & has_position()),
                F.window("event_time", "1 hour"),
                "hour_start",
                F.max("temperature").alias("max_temperature"),
                F.min("humidity").alias("min_humidity"),
                F.max("wind_speed").alias("max_wind_speed"),
            )
            _upsert_metrics(
                batch,
                hourly_table,
                key,
                metrics,
                merge_fns,
                {"mean_ffwi": _mean_ffwi()},
            )
            untimely_readings = readings.filter(~is_timely()).withColumn(
                "arrival_date", clock.utc_date("arrival_time")
            )
            batch.append_once(untimely_table, untimely_readings, ["sequence_no"])

    run_batches(records, process_batch, output, every)
    return hourly_table, untimely_table


def keep_sliding_risk(
    records: DataFrame, output: str, every: str | None = None
) -> PartitionedTable:
    """Maintain each region's FFWI metrics over three-hour windows that slide every 30 minutes."""
    schema = (
        "region string, window_start timestamp, reading_count bigint, mean_ffwi double, "
        f"max_ffwi double, {_MERGE_COLUMNS}, event_date date"
    )
    table = PartitionedTable(records.sparkSession, output, schema, ["event_date"])
    key = ["window_start", "region", "event_date"]

    def process_batch(batch: MicroBatch) -> None:
        metrics = _aggregate_by_window(
            prepare_on_time_readings(batch.rows).filter(has_index()),
            F.window("event_time", "3 hours", "30 minutes"),
            "window_start",
            F.max("ffwi").alias("max_ffwi"),
        )
        _upsert_metrics(
            batch,
            table,
            key,
            metrics,
            {"max_ffwi": F.greatest},
            {"mean_ffwi": _mean_ffwi()},
        )

    run_batches(records.select("arrival_time", "payload"), process_batch, output, every)
    return table


def _latest_conditions_table(spark: SparkSession, output: str) -> PartitionedTable:
    schema = (
        "latitude double, longitude double, sequence_no bigint, event_time timestamp, "
        "temperature double, humidity double, wind_speed double, ffwi double, shard int"
    )
    return PartitionedTable(spark, output, schema, ["shard"])


def _latest_per_station(readings: DataFrame, *extra_keys: str) -> DataFrame:
    latest = F.max(F.struct("event_time", "sequence_no", *MEASURES, "ffwi")).alias(
        "newest"
    )
    return (
        readings.groupBy(*STATION, *extra_keys)
        .agg(latest)
        .select(*STATION, "newest.*", *extra_keys)
    )


def read_latest_conditions(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest row per station from the table :func:`keep_latest_conditions` writes to ``output``."""
    table = _latest_conditions_table(spark, output)
    return _latest_per_station(table.read()).select(*table.columns[:-1])


def keep_latest_conditions(
    records: DataFrame,
    output: str,
    every: str | None = None,
    shards: int = 8,
    compact_every: int = 30,
) -> DataFrame:
    """Maintain the latest reading for each station.

    Readings timestamped too far in the future are ignored, so they cannot mask later updates.

    The table is merge-on-read: a micro-batch only appends rows for its own stations, and
    :func:`read_latest_conditions` selects the latest. Every ``compact_every`` micro-batches, one shard
    is compacted in round-robin order to drop superseded rows. ``shards`` may be increased at any time.
    """
    table = _latest_conditions_table(records.sparkSession, output)

    def process_batch(batch: MicroBatch) -> None:
        readings = prepare_valid_readings(
            parse_readings(batch.rows).filter(has_position())
        )
        latest = _latest_per_station(
            readings.filter(arrival_lag() >= -MAX_CLOCK_LEAD * clock.MICROS_PER_SECOND)
        )
        table.append(
            latest.withColumn("shard", F.pmod(F.hash(*STATION), F.lit(shards)))
        )
        compaction_no, batches_since_compaction = divmod(
            batch.number + 1, compact_every
        )
        if not batches_since_compaction:
            table.rewrite(
                _latest_per_station(
                    table.read([f"shard={compaction_no % shards}"]), "shard"
                )
            )

    run_batches(records, process_batch, output, every)
    return read_latest_conditions(table.spark, output)
