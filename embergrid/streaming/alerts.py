"""Streaming jobs for alerts, high-risk episodes, confirmations, anomalies and silent stations.

Each job's final output is independent of micro-batch boundaries and record order. A micro-batch
with out-of-order data revises the stored rows from its earliest record onwards.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE
from embergrid.functions.fire_index import HIGH_READING_THRESHOLD
from embergrid.operators.readings import (
    MAX_CLOCK_LEAD,
    MAX_DELAY,
    STATION,
    filter_valid,
    has_index,
    has_position,
    parse_readings,
    prepare_on_time_readings,
    with_ffwi,
    with_region,
)
from embergrid.operators.regions import CENTRE, with_region_name, with_centre
from embergrid.scaling.joins import broadcast_if_small, look_up
from embergrid.scaling.quantiles import Quantile, exact_quantiles
from embergrid.scaling.sequences import spans, with_adjacent_rows
from embergrid.scaling.workspace import materialise
from embergrid.sources.files import ManagedFolder
from embergrid.sources.partitioned import PartitionedTable
from embergrid.streaming.journal import Journal, hours_between
from embergrid.streaming.revisions import RevisingJob, Revision, TriggerInput
from embergrid.streaming.runner import CommitLog, MicroBatch, run_batches

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def _read_since(table: PartitionedTable, time_col: str, micros: int) -> DataFrame:
    """Read rows whose ``time_col`` is null or at or after the epoch timestamp ``micros``.

    The table must be partitioned by the date of ``time_col``.
    """
    day = date(1970, 1, 1) + timedelta(microseconds=micros)
    return table.read(table.stored_since(day)).filter(
        F.isnull(time_col) | (F.col(time_col) >= clock.timestamp_literal(micros))
    )


def _semi_join_regions(df: DataFrame, other_df: DataFrame) -> DataFrame:
    return df.join(
        broadcast_if_small(other_df.select("region").distinct()), "region", "left_semi"
    )


def _high_risk_readings(records: DataFrame) -> DataFrame:
    return with_region(
        prepare_on_time_readings(records).filter(
            F.col("ffwi") >= HIGH_READING_THRESHOLD
        )
    )


def raise_alerts(
    records: DataFrame,
    output: str,
    every: str | None = None,
    raise_at: float = HIGH_READING_THRESHOLD,
    clear_below: float = 40.0,
) -> PartitionedTable:
    """Raise an alert when a station's FFWI reaches ``raise_at``, and clear it below ``clear_below``.

    A reading outside this hysteresis band determines the alert state regardless of history. A
    transition is therefore any such reading whose action differs from the previous one, and only
    alerted stations are kept in state. These readings are also written to a journal, which is
    replayed only when a micro-batch arrives out of order.
    """
    spark = records.sparkSession
    schema = (
        "sequence_no bigint, latitude double, longitude double, event_time timestamp, "
        "ffwi double, action string, arrival_time timestamp"
    )
    table = PartitionedTable(
        spark, output, f"{schema}, arrival_date date", ["arrival_date"], shrinks=True
    )
    journal = Journal(spark, output, schema, "arrival_time")
    columns = table.columns[:-1]
    order_cols = ["arrival_time", "sequence_no"]
    action = F.when(F.col("ffwi") >= raise_at, "raise").when(
        F.col("ffwi") < clear_below, "clear"
    )
    previous_action = F.coalesce("previous.action", F.lit("clear"))
    is_transition = F.isnotnull("sequence_no") & (F.col("action") != previous_action)
    is_active_alert = F.isnull("next") & (F.col("action") == "raise")

    def compute_revision(trigger: TriggerInput) -> Revision:
        since = trigger.arrivals.first
        station_cols = list(STATION)
        readings = prepare_on_time_readings(trigger.batch.rows).withColumn(
            "action", action
        )
        events = materialise(readings.filter(F.isnotnull("action")).select(*columns))
        batch_stations = broadcast_if_small(events.select(*station_cols).distinct())
        journal.add(trigger.batch, events, trigger.arrivals.hours)
        if trigger.before is not None and since <= trigger.before:
            replayed = journal.read(hours_between(since, trigger.now)).join(
                batch_stations, station_cols, "left_semi"
            )
            events = replayed.filter(
                F.col("arrival_time") >= clock.timestamp_literal(since)
            ).select(*columns)

        existing = _read_since(table, "arrival_time", since).join(
            batch_stations, station_cols, "left_semi"
        )
        alerted = _previously_alerted_stations(
            existing, trigger.carried.join(batch_stations, station_cols, "left_semi")
        )
        initial_state = alerted.withColumns(
            {
                "action": F.lit("raise"),
                "arrival_time": clock.timestamp_literal(since - 1),
            }
        )
        history = events.unionByName(initial_state, allowMissingColumns=True)
        state_events = materialise(
            with_adjacent_rows(
                history, station_cols, order_cols, ["action"], bursts=True
            ).filter(is_transition | is_active_alert)
        )
        transitions = state_events.filter(is_transition).withColumn(
            "arrival_date", clock.utc_date("arrival_time")
        )
        unchanged_state = trigger.carried.join(
            batch_stations, station_cols, "left_anti"
        )
        return Revision(
            existing,
            transitions,
            unchanged_state.union(
                state_events.filter(is_active_alert).select(*station_cols)
            ),
        )

    return RevisingJob(
        table, ["sequence_no"], compute_revision, "latitude double, longitude double"
    ).run(records, every)


def _previously_alerted_stations(
    transitions: DataFrame, active_alerts: DataFrame
) -> DataFrame:
    """Roll back ``transitions`` from ``active_alerts`` to find the stations alerted before them."""
    rollback_deltas = transitions.select(
        *STATION, F.when(F.col("action") == "raise", -1).otherwise(1).alias("level")
    )
    by_station = rollback_deltas.union(
        active_alerts.select(*STATION, F.lit(1))
    ).groupBy(*STATION)
    return (
        by_station.agg(F.sum("level").alias("level"))
        .filter(F.col("level") > 0)
        .drop("level")
    )


def track_episodes(
    records: DataFrame, output: str, every: str | None = None, gap: int = 90 * MINUTE
) -> DataFrame:
    """Sessionise each region's high-risk readings into episodes separated by more than ``gap`` seconds.

    The table has one row per episode, including open ones. New readings extend or merge stored episodes.
    """
    schema = (
        "region string, first_time timestamp, last_time timestamp, reading_count bigint, "
        "peak_ffwi double, last_date date"
    )
    table = PartitionedTable(
        records.sparkSession, output, schema, ["last_date"], shrinks=True
    )
    region_window = Window.partitionBy("region").orderBy("first_time", "last_time")
    idle_micros = clock.micros_between(
        F.max("last_time").over(region_window.rowsBetween(*_PRECEDING_ROWS)),
        "first_time",
    )

    def compute_revision(trigger: TriggerInput) -> Revision:
        aggregates = [
            F.count("*").alias("reading_count"),
            F.max("ffwi").alias("peak_ffwi"),
        ]
        incoming = materialise(
            spans(
                _high_risk_readings(trigger.batch.rows),
                ["region"],
                "event_time",
                gap,
                *aggregates,
            )
        )
        candidates = _read_since(
            table,
            "last_time",
            trigger.arrivals.first - (MAX_DELAY + gap) * MICROS_PER_SECOND,
        )
        existing = _semi_join_regions(candidates, incoming)
        episodes = (
            incoming.unionByName(existing.drop("last_date"))
            .withColumn(
                "starts", F.when(idle_micros <= gap * MICROS_PER_SECOND, 0).otherwise(1)
            )
            .withColumn("episode", F.sum("starts").over(region_window))
            .groupBy("region", "episode")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("reading_count").alias("reading_count"),
                F.max("peak_ffwi").alias("peak_ffwi"),
            )
        )
        return Revision(
            existing, episodes.withColumn("last_date", clock.utc_date("last_time"))
        )

    return (
        RevisingJob(table, ["first_time", "region"], compute_revision)
        .run(records, every)
        .read()
        .drop("last_date")
    )


def with_confirmation(readings: DataFrame, reach: int = HOUR) -> DataFrame:
    """Add ``confirmed``: whether another station in the region has a reading within ``reach`` seconds.

    To avoid a pairwise self-join, time is split into buckets of ``reach`` seconds. Each bucket keeps
    two candidate stations of its own and the two closest in time from each adjacent bucket. Two are
    enough, because at least one always differs from the reading's own station.
    """
    bucketed = readings.withColumns(
        {"station": F.struct(*STATION), "slot": clock.slot("event_time", reach)}
    )
    bucket_offset = F.col("side")
    closest_micros = F.when(bucket_offset < 0, F.unix_micros("last_time")).otherwise(
        F.unix_micros("first_time")
    )
    proximity_window = Window.partitionBy("region", "slot", "side").orderBy(
        bucket_offset * F.col("micros"), "station"
    )
    candidates = (
        spans(bucketed, ["region", "station"], "event_time", reach)
        .withColumn("side", F.explode(F.lit([-1, 0, 1])))
        .withColumns(
            {
                "slot": clock.slot("first_time", reach) - bucket_offset,
                "micros": closest_micros,
            }
        )
        .withColumn("place", F.row_number().over(proximity_window))
        .filter(F.col("place") <= 2)
        .groupBy("region", "slot")
        .agg(F.collect_list(F.struct("station", "micros")).alias("witnesses"))
    )

    def confirms_reading(candidate: Column) -> Column:
        diff_micros = F.abs(candidate["micros"] - F.unix_micros("event_time"))
        return (candidate["station"] != F.col("station")) & (
            diff_micros <= reach * MICROS_PER_SECOND
        )

    return look_up(bucketed, candidates, ["region", "slot"]).select(
        *readings.columns, F.exists("witnesses", confirms_reading).alias("confirmed")
    )


def confirm_risk(
    records: DataFrame, output: str, every: str | None = None, reach: int = HOUR
) -> DataFrame:
    """Flag whether another station in the region confirms each high-risk reading within ``reach`` seconds.

    Each reading is written immediately, and its row is updated if a confirmation arrives later.
    """
    schema = (
        "sequence_no bigint, region string, event_time timestamp, ffwi double, confirmed boolean, "
        "latitude double, longitude double, event_date date"
    )
    table = PartitionedTable(records.sparkSession, output, schema, ["event_date"])

    def compute_revision(trigger: TriggerInput) -> Revision:
        incoming = _high_risk_readings(trigger.batch.rows).withColumn(
            "confirmed", F.lit(False)
        )
        incoming = materialise(incoming.select(*table.columns))
        start_micros = trigger.arrivals.first - (MAX_DELAY + reach) * MICROS_PER_SECOND
        end_time = clock.timestamp_literal(
            trigger.arrivals.last + (MAX_CLOCK_LEAD + reach) * MICROS_PER_SECOND
        )
        candidates = _read_since(table, "event_time", start_micros).filter(
            F.col("event_time") <= end_time
        )
        existing = _semi_join_regions(candidates, incoming)
        combined = existing.unionByName(incoming).withColumnRenamed(
            "confirmed", "known"
        )
        flagged = with_confirmation(combined, reach).withColumn(
            "confirmed", F.col("confirmed") | F.col("known")
        )
        return Revision(existing, flagged)

    return (
        RevisingJob(table, ["sequence_no"], compute_revision)
        .run(records, every)
        .read()
        .drop(*STATION, "event_date")
    )


def report_silences(
    records: DataFrame,
    output: str,
    every: str | None = None,
    longer_than: int = 3 * HOUR,
) -> DataFrame:
    """Report gaps of more than ``longer_than`` seconds in which no record arrived from a station.

    A gap is written as soon as it exceeds the threshold, and ``heard_again`` is set when the station
    resumes. Each station's first and last arrival times are kept in state, and it counts as active
    between them except during its stored gaps. A late record inside a gap splits it in two.
    """
    schema = "latitude double, longitude double, last_heard timestamp, heard_again timestamp, return_date date"
    table = PartitionedTable(
        records.sparkSession, output, schema, ["return_date"], shrinks=True
    )
    station_window = Window.partitionBy(*STATION).orderBy("last_heard")

    def to_boundary_events(
        intervals: DataFrame, increment_col: str, decrement_col: str
    ) -> DataFrame:
        deltas = F.stack(
            F.lit(2), F.col(increment_col), F.lit(1), F.col(decrement_col), F.lit(-1)
        )
        return intervals.select(*STATION, deltas.alias("last_heard", "step"))

    def compute_revision(trigger: TriggerInput) -> Revision:
        readings = parse_readings(trigger.batch.rows).filter(has_position())
        active_spans = materialise(
            spans(readings, STATION, "arrival_time", longer_than)
        ).unionByName(trigger.carried)
        existing = _read_since(table, "heard_again", trigger.arrivals.first)
        gap_micros = clock.micros_between(
            "last_heard",
            F.coalesce("heard_again", clock.timestamp_literal(trigger.now)),
        )
        gaps = (
            to_boundary_events(active_spans, "first_time", "last_time")
            .union(
                to_boundary_events(
                    existing.filter(F.isnotnull("heard_again")),
                    "heard_again",
                    "last_heard",
                )
            )
            .groupBy(*STATION, "last_heard")
            .agg(F.sum("step").alias("step"))
            .withColumn("cover", F.sum("step").over(station_window))
            .withColumn("heard_again", F.lead("last_heard").over(station_window))
            .filter(
                (F.col("cover") == 0) & (gap_micros > longer_than * MICROS_PER_SECOND)
            )
            .withColumn("return_date", clock.utc_date("heard_again"))
        )
        time_bounds = F.min("first_time").alias("first_time"), F.max("last_time").alias(
            "last_time"
        )
        return Revision(
            existing, gaps, active_spans.groupBy(*STATION).agg(*time_bounds)
        )

    state_schema = (
        "latitude double, longitude double, first_time timestamp, last_time timestamp"
    )
    job = RevisingJob(table, ["last_heard", *STATION], compute_revision, state_schema)
    return job.run(records, every).read().drop("return_date")


def _scored_readings_with_centre(readings: DataFrame) -> DataFrame:
    return with_centre(
        with_ffwi(filter_valid(readings)).filter(has_position() & has_index())
    )


def region_baselines(
    history: DataFrame, percentile: int = 95, min_readings: int = 100
) -> DataFrame:
    """Compute the exact FFWI percentile for each region with at least ``min_readings``, keyed by its centre."""
    baseline = Quantile("baseline_ffwi", "ffwi", percentile)
    region_stats = exact_quantiles(
        _scored_readings_with_centre(history),
        CENTRE,
        [baseline],
        F.count("*").alias("n"),
    )
    return region_stats.filter(F.col("n") >= min_readings).drop("n")


def flag_above_baseline(
    records: DataFrame, history: DataFrame, output: str, every: str | None = None
) -> PartitionedTable:
    """Write the streamed readings whose FFWI exceeds their region's historical 95th percentile.

    The baselines are computed on the first run and reused after a restart.
    """
    spark = records.sparkSession
    commit_log = CommitLog(spark, output)
    if not commit_log.get("baselines"):
        folder = ManagedFolder(spark, f"{output}/_baselines")
        region_baselines(history).write.parquet(folder.path)
        commit_log.put("baselines", {"folder": folder.name})
    baselines = spark.read.parquet(
        f"{output}/_baselines/{commit_log.get('baselines')['folder']}"
    )
    schema = "sequence_no bigint, region string, ffwi double, baseline_ffwi double, arrival_date date"
    table = PartitionedTable(spark, output, schema, ["arrival_date"])

    def process_batch(batch: MicroBatch) -> None:
        scored = _scored_readings_with_centre(parse_readings(batch.rows)).select(
            "sequence_no",
            *CENTRE,
            "ffwi",
            clock.utc_date("arrival_time").alias("arrival_date"),
        )
        anomalies = look_up(scored, baselines, CENTRE).filter(
            F.col("ffwi") - F.col("baseline_ffwi") > 1e-6
        )
        batch.append_once(table, with_region_name(anomalies), ["sequence_no"])

    run_batches(records, process_batch, output, every)
    return table
