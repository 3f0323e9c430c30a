"""Test that the scaling utilities return exact results for hot keys and spatially skewed data."""

import math
import random

import pytest
from pyspark.sql import functions as F

from embergrid import session
from embergrid.operators import proximity, vetting
from embergrid.scaling import joins, quantiles, sequences
from embergrid.scaling.quantiles import Quantile, exact_quantiles
from embergrid.scaling.sequences import with_adjacent_rows
from tests.support import (
    assert_matches_statement,
    make_df,
    reading,
    collect_rows,
    write_tables,
)

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def nearest_rank_percentile(values, percent):
    non_null = sorted(value for value in values if value is not None)
    return (
        non_null[max(-(-len(non_null) * percent // 100), 1) - 1] if non_null else None
    )


def test_quantiles_are_exact_for_any_group_size_and_distribution(spark):
    rng = random.Random(5)
    groups = {
        f"size {n}": [rng.gauss(0, 1) for _ in range(n)]
        for n in (1, 2, 60, 100, 4999, 5000, 5001)
    }
    groups |= {
        None: [rng.random() for _ in range(200_000)],
        "ties": [float(rng.randrange(3)) for _ in range(30_000)],
        "two halves": [0.0, 1.0] * 10_000,
        "every magnitude": [
            rng.choice((-1, 1)) * 10 ** rng.uniform(-300, 300) for _ in range(50_000)
        ],
        "endless": [-math.inf, math.inf] * 5000 + [1.0, 2.0],
        "with nulls": [None, 3.0, None, 1.0],
        "only nulls": [None],
    }
    percents = (0, 7, 50, 95, 99, 100)
    df = make_df(
        spark,
        [(k, v) for k, values in groups.items() for v in values],
        "k string, v double",
    )
    result = exact_quantiles(
        df,
        ["k"],
        [Quantile(f"p{p}", "v", p) for p in percents],
        F.count("*").alias("n"),
    )
    assert {key: stats for key, *stats in collect_rows(result)} == {
        key: [*(nearest_rank_percentile(values, p) for p in percents), len(values)]
        for key, values in groups.items()
    }


def test_quantiles_preserve_bigint_precision_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = spark.range(2**60, 2**60 + 100_001).withColumn("k", F.lit(1))
    assert collect_rows(exact_quantiles(df, ["k"], [Quantile("median", "id")])) == [
        (1, 2**60 + 50_000)
    ]


def test_only_tables_within_size_threshold_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    assert joins.materialise_and_check_size(
        make_df(spark, [("x",)] * 10, "text string")
    )[1]
    assert not joins.materialise_and_check_size(
        make_df(spark, [("x" * 2000,)] * 10, "text string")
    )[1]


def test_look_up_salts_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = spark.range(0, 40_000, numPartitions=40).select(
        F.when(F.col("id") < 100, F.col("id")).alias("k")
    )
    lookup_df = make_df(
        spark,
        [(None, "hot"), *((k, "cold") for k in range(50))],
        "k bigint, label string",
    )
    with session.settings(spark, NO_BROADCAST_OR_AQE_CONF):
        joined_df = joins.look_up(df, lookup_df, ["k"], "left", rows_per_salt=500)
        pdf = joined_df.select("label", F.spark_partition_id().alias("task")).toPandas()
    assert pdf["label"].fillna("none").value_counts().to_dict() == {
        "hot": 39_900,
        "cold": 50,
        "none": 50,
    }
    assert pdf["task"].value_counts().max() < 15_000


@pytest.fixture(scope="module")
def busy_stations(tmp_path_factory):
    """Write series with bursts, duplicates, corrections, stuck values, on-the-hour readings and long gaps."""
    rng = random.Random(11)
    rows = []
    for station in [(1.0, 1.0), (0.0, 0.0), (-0.0, 0.0), (999.0, 999.0), (1.0, None)]:
        minutes, measures = -2000.0, (50.0, 90.0, 20.0)
        for _ in range(2500):
            minutes += rng.choices(
                (0, 0.05, 1, 10, 60, 120, 180, 181), (8, 75, 8, 3, 3, 1, 1, 1)
            )[0]
            if rng.random() < 0.02:
                minutes = math.ceil(minutes / 60) * 60.0
            if rng.random() < 0.3:
                measures = (
                    rng.choice((38.0, 50.0, 62.0, 63.0, 99.0)),
                    90.0,
                    rng.choice((5.0, 20.0)),
                )
            rows.append(reading(minutes, station, *measures))
    rows += [
        ("1969-12-31T23:30:00", 1.0, 1.0, 50.0, 90.0, 20.0),
        (None, 1.0, 1.0, 50.0, 90.0, 20.0),
    ]
    rng.shuffle(rows)
    return write_tables(tmp_path_factory.mktemp("busy"), readings=rows)


@pytest.mark.parametrize(
    "name",
    [
        "station_gaps",
        "stuck_sensor_runs",
        "temperature_spikes",
        "resample_station_hours",
        "hours_at_high_risk",
    ],
)
def test_time_sliced_series_match_reference_sql(spark, busy_stations, name):
    assert assert_matches_statement(spark, name, busy_stations)


@pytest.mark.parametrize(
    "name",
    [
        "stuck_sensor_runs",
        "temperature_spikes",
        "hours_at_high_risk",
        "publish_trusted_history",
    ],
)
def test_mixed_day_minute_and_split_slices_match_reference_sql(
    spark, busy_stations, monkeypatch, name
):
    monkeypatch.setattr(sequences, "BUSY_DAY_ROWS", 200)
    monkeypatch.setattr(vetting, "ROWS_PER_TASK", 8)
    assert assert_matches_statement(spark, name, busy_stations)


def test_findings_over_broadcast_threshold_do_not_reshuffle_readings(
    spark, tmp_path, monkeypatch
):
    alternating_rows = [
        reading(60 * hour, t=40.0 + 20 * (hour % 2)) for hour in range(100)
    ]
    joined_columns = []
    salted_join = joins.salted_join
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2000)
    monkeypatch.setattr(
        joins,
        "salted_join",
        lambda df, *args: joined_columns.extend(df.columns) or salted_join(df, *args),
    )
    tables = write_tables(tmp_path, readings=alternating_rows * 2)
    report = assert_matches_statement(spark, "publish_trusted_history", tables)
    assert [sum(counts) for counts in zip(*(row[2:9] for row in report))] == [
        0,
        0,
        100,
        0,
        98,
        0,
        2,
    ]
    assert "timestamp_text" not in joined_columns


@pytest.fixture(scope="module")
def crowded_places(tmp_path_factory):
    """Write a jittered hotspot amid sparse stations, plus points at its search radius, the date line and a pole."""
    rng = random.Random(13)

    def sample_around(latitude, longitude, spread, count):
        return [
            (
                latitude + rng.uniform(-spread, spread),
                (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    def make_positions():
        ring = [
            (0.1349 * math.sin(angle), 30 + 0.1349 * math.cos(angle))
            for angle in range(5)
        ]
        pole = [(90 - rng.random() / 50, rng.uniform(-180, 180)) for _ in range(20)]
        return (
            sample_around(0, 30, 0.003, 700)
            + sample_around(0, 30, 0.25, 80)
            + ring
            + sample_around(10, 180, 0.02, 30)
            + pole
        )

    reported = make_positions() + [
        (5.0, 5.0),
        (6.0, 6.0),
        (-40.0, 7.0),
        (999.0, 0.0),
        (None, 1.0),
    ]
    registered = make_positions() + [
        (5.0, 5.001),
        (5.0, 4.999),
        (6.0, 6.0),
        (6.0, 6.0),
        (999.0, 0.0),
        (None, 1.0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        readings=[
            reading(0, position, t=float(rng.randrange(400, 700)) / 10)
            for position in reported
        ],
        stations=[
            (station_id, 1, *position) for station_id, position in enumerate(registered)
        ],
    )


@pytest.mark.parametrize("name", ["match_positions_to_stations", "neighbour_check"])
def test_proximity_search_matches_brute_force_in_dense_areas(
    spark, crowded_places, name
):
    assert assert_matches_statement(spark, name, crowded_places)


def test_hotspot_points_share_few_search_proxies(spark, crowded_places):
    points = spark.read.parquet(f"{crowded_places}/readings.parquet").where(
        "abs(latitude) < 1"
    )
    hotspot_df = proximity.with_proxy(points, 15_000).where(
        "hypot(latitude, longitude - 30) < 0.005"
    )
    assert hotspot_df.count() >= 700 > 5 * hotspot_df.select("proxy").distinct().count()


def test_dense_area_wider_than_radius_gives_exact_results_with_one_search(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(17)
    positions = [(rng.random() * 0.3, 30 + rng.random() * 0.3) for _ in range(900)]
    station_days = [
        (day, position) for day in range(3) for position in rng.sample(positions, 700)
    ]
    tables = write_tables(
        tmp_path,
        readings=[
            reading(1440 * day, position, rng.randrange(400, 700) / 10)
            for day, position in station_days
        ],
    )
    searches, reach_of = [], proximity.reach_of
    monkeypatch.setattr(
        proximity,
        "reach_of",
        lambda *args: searches.append(reach_of(*args)) or searches[-1],
    )
    pairs_per_day = (
        sum(
            row[4] for row in assert_matches_statement(spark, "neighbour_check", tables)
        )
        / 3
    )
    assert len(searches) == 1 and searches[0].count() < pairs_per_day


def test_burst_with_identical_timestamps_is_spread_across_partitions(spark):
    burst_df = spark.range(40_000).withColumns(
        {"station": F.lit(1), "time": F.timestamp_seconds(F.lit(0))}
    )
    with session.settings(spark, NO_BROADCAST_OR_AQE_CONF):
        adjacent_df = with_adjacent_rows(
            burst_df, ["station"], ["time", "id"], ["id"], bursts=True
        )
        partition_counts = collect_rows(
            adjacent_df.where("previous.id = id - 1")
            .groupBy(F.spark_partition_id())
            .count()
        )
    assert (
        sum(n for _, n in partition_counts) == 39_999
        and max(n for _, n in partition_counts) < 20_000
    )


def test_second_scan_for_large_group_pushes_down_key_filter(
    spark, tmp_path, monkeypatch
):
    spark.range(9000).withColumn("k", F.greatest("id", F.lit(7000))).write.parquet(
        str(tmp_path / "rows")
    )
    scans, original_settle = [], quantiles._settle
    monkeypatch.setattr(
        quantiles,
        "_settle",
        lambda values, *args: scans.append(values) or original_settle(values, *args),
    )
    medians = exact_quantiles(
        spark.read.parquet(str(tmp_path / "rows")), ["k"], [Quantile("median", "id")]
    )
    assert (7000, 3500) in collect_rows(medians)
    assert (
        "LessThanOrEqual(k,7000)"
        in scans[0]._jdf.queryExecution().executedPlan().toString()
    )
