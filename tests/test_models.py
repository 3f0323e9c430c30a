"""Evaluate models on held-out data, against direct solutions, and with injected faults."""

import json
import math
import random
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from embergrid.models import calibration, climates, forecast, humidity
from embergrid.operators.proximity import OTHER
from embergrid.operators.readings import READING_COLUMNS, STATION, with_event_time
from embergrid.plans.learning import queries
from embergrid.plans.statements import load_statement
from embergrid.plans.stations.queries import producer_daily_health
from embergrid.sources.tables import load
from tests.support import (
    assert_same_rows,
    make_df,
    reading,
    collect_rows,
    run_sql,
    write_tables,
)

TEST_FROM = date(2024, 12, 30)


def with_altered_humidity(readings, condition):
    altered = F.when(condition & F.col("humidity").between(0, 100), 77.0).otherwise(
        F.col("humidity")
    )
    return (
        with_event_time(readings)
        .withColumn("humidity", altered)
        .select(*READING_COLUMNS)
    )


def test_forecast_beats_both_baselines_without_data_leakage(spark, data_dir, tmp_path):
    readings = load(spark, data_dir, "readings")
    forecasts, metrics = forecast.forecast_next_day(
        readings, TEST_FROM, str(tmp_path / "a")
    )
    _, expected = run_sql(load_statement("next_day_outcomes"), data_dir)
    assert_same_rows(forecasts.drop("predicted_ffwi"), expected)
    assert metrics["rmse"] < 0.75 * min(
        metrics["rmse_previous_day"], metrics["rmse_training_mean"]
    )
    assert json.loads((tmp_path / "a" / "metrics.json").read_text()) == metrics
    assert LinearRegressionModel.load(str(tmp_path / "a" / "model")).numFeatures

    up_to_cutoff = F.col("event_date") <= TEST_FROM
    altered_df = with_altered_humidity(readings, F.col("event_date") >= TEST_FROM)
    rerun_df = forecast.forecast_next_day(
        altered_df, TEST_FROM, str(tmp_path / "b")
    ).predictions
    assert_same_rows(
        rerun_df.where(up_to_cutoff).drop("actual_ffwi"),
        collect_rows(forecasts.where(up_to_cutoff).drop("actual_ffwi")),
    )


def test_outlook_beats_previous_day_baseline_on_stream_data(spark, data_dir):
    _, daily_rows = run_sql(load_statement("rebuild_days_from_archive"), data_dir)
    actuals = {
        region: mean
        for region, *day, _, _, _, mean, _ in daily_rows
        if day == [2025, 1, 4]
    }
    outlook = queries.next_day_outlook(spark, data_dir).toPandas()
    squared_errors = (
        outlook[["predicted_ffwi", "previous_ffwi"]].sub(
            outlook["region"].map(actuals), axis=0
        )
        ** 2
    )
    assert len(squared_errors.dropna()) > 20
    assert (
        squared_errors["predicted_ffwi"].mean() < squared_errors["previous_ffwi"].mean()
    )


def test_early_warning_ranks_high_risk_hours_first(spark, data_dir, tmp_path):
    warnings, metrics = forecast.warn_of_high_risk(
        load(spark, data_dir, "readings"), TEST_FROM, str(tmp_path)
    )
    assert_same_rows(
        warnings.drop("probability"),
        run_sql(load_statement("later_hour_outcomes"), data_dir)[1],
    )
    pdf = warnings.toPandas()
    n_pos = pdf["became_high"].sum()
    n_neg = (~pdf["became_high"]).sum()
    auc = (
        pdf["probability"].rank()[pdf["became_high"]].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert pdf["probability"].between(0, 1).all() and auc > 0.9
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)
    assert LogisticRegressionModel.load(str(tmp_path / "model")).numFeatures


def test_early_warning_does_not_use_future_readings(spark, data_dir, tmp_path):
    readings = load(spark, data_dir, "readings")
    cutoff = "TIMESTAMP '2024-12-31 12:00:00Z'"
    altered_df = with_altered_humidity(readings, F.expr(f"event_time >= {cutoff}"))
    before, after = (
        forecast.warn_of_high_risk(
            df, TEST_FROM, str(tmp_path / name)
        ).predictions.drop("became_high")
        for name, df in (("before", readings), ("after", altered_df))
    )
    assert_same_rows(
        after.where(f"hour_start < {cutoff}"),
        collect_rows(before.where(f"hour_start < {cutoff}")),
    )
    assert not after.exceptAll(before).where(f"hour_start = {cutoff}").isEmpty()


def test_outlook_saves_and_flags_fallback_without_training_data(spark, tmp_path):
    predictions, _ = forecast.outlook(
        make_df(spark, [reading()], "readings"), str(tmp_path)
    )
    assert_same_rows(
        predictions.select("event_date", "predicted_ffwi"),
        [(date(2025, 1, 4), 17.321785)],
    )
    assert json.loads((tmp_path / "metrics.json").read_text()) == {"fallback": True}
    assert (
        json.loads((tmp_path / "model" / "fallback.json").read_text())["rule"]
        == "late_ffwi"
    )


def test_outlook_and_producer_health_ignore_outlier_timestamps(spark, tmp_path):
    hours = [hour for hour in range(5 * 24) if hour // 24 != 2]
    rows = [
        reading((365 * 24 + 12 + hour) * 60, w=10.0 + hour % 7)
        for hour in [*hours, 5 * 24]
    ]
    rows += [(f"2036-02-07T{hour:02}:00:00", *reading()[1:]) for hour in range(9)] * 500
    tables = write_tables(tmp_path, readings=rows, stations=[(1, 7, *reading()[1:3])])
    assert collect_rows(
        queries.next_day_outlook(spark, tables).select("event_date")
    ) == [(date(2026, 1, 9),)]
    health = producer_daily_health(spark, tables).select("event_date", "dark_hours")
    assert_same_rows(
        health, [(date(2026, 1, day), 24 * (day == 6)) for day in range(4, 9)]
    )


def test_night_only_station_is_compared_against_the_same_hours(spark, tmp_path):
    rng, rows = random.Random(43), []
    positions = [(45.1 + y / 25, 7.1 + x / 25) for y, x in product(range(3), repeat=2)]
    for (station_id, position), hour in product(enumerate(positions), range(10 * 24)):
        temperature = (
            50
            - 12 * math.cos(hour * math.tau / 24)
            + rng.gauss(0, 0.5)
            + 7 * (station_id == 1)
        )
        if station_id > 1 or hour % 24 < 5:
            rows.append(
                reading(
                    (hour + 12) * 60,
                    position,
                    temperature,
                    60 + rng.gauss(0, 1),
                    15 + rng.gauss(0, 1),
                )
            )
    tables = write_tables(
        tmp_path,
        readings=rows,
        stations=[(n, 1, *position) for n, position in enumerate(positions)],
    )
    (diagnosis,) = (
        queries.diagnose_sensor_faults(spark, tables)
        .where("measure IS NOT NULL")
        .collect()
    )
    assert (diagnosis.station_id, diagnosis.fault, round(diagnosis.magnitude)) == (
        1,
        "miscalibrated",
        7,
    )


def test_station_links_match_brute_force_in_dense_area_wider_than_radius(
    spark, tmp_path
):
    rng = random.Random(47)
    positions = [(45 + rng.random() / 4, 7 + rng.random() / 10) for _ in range(150)]
    station_hours = [
        (position, hour)
        for position in positions
        for hour in rng.sample(range(0, 800, 20), 31)
    ]
    tables = write_tables(
        tmp_path,
        readings=[
            reading(hour * 60, position, rng.uniform(40, 70))
            for position, hour in station_hours
        ],
    )
    _, expected = run_sql(load_statement("station_links"), tables)
    assert 1000 < len(expected) < 150 * 149 / 2
    assert_same_rows(
        calibration.station_links(load(spark, tables, "readings")), expected
    )


def test_humidity_imputation_is_accurate_without_target_leakage(
    spark, data_dir, tmp_path
):
    readings = load(spark, data_dir, "readings")
    holdout_start = date(2025, 1, 2)
    estimates, metrics = humidity.impute_humidity(
        readings, holdout_start, str(tmp_path / "a")
    )
    assert_same_rows(
        estimates.drop("estimated_humidity"),
        run_sql(load_statement("readings_to_impute"), data_dir)[1],
    )
    assert estimates.where(
        ~F.coalesce(F.col("estimated_humidity").between(0, 100), F.lit(False))
    ).isEmpty()
    assert metrics["rmse"] < 0.4 * metrics["rmse_training_mean"]

    first_hour = F.expr(
        "event_time BETWEEN TIMESTAMP '2025-01-02 00:00:00Z' AND TIMESTAMP '2025-01-02 00:59:00Z'"
    )
    rerun = humidity.impute_humidity(
        with_altered_humidity(readings, first_hour), holdout_start, str(tmp_path / "b")
    )
    rerun_rows = collect_rows(rerun.predictions.where(first_hour).drop("humidity"))
    assert rerun_rows
    assert_same_rows(estimates.where(first_hour).drop("humidity"), rerun_rows)


def test_climate_clustering_cost_is_near_best_of_random_restarts(spark, data_dir):
    pdf = queries.cluster_region_climates(spark, data_dir).toPandas()
    assert_same_rows(
        pdf.drop(columns="cluster").itertuples(index=False),
        run_sql(load_statement("region_profiles"), data_dir)[1],
    )
    features = pdf.drop(columns=["region", "cluster"]).to_numpy()
    points = (features - features.mean(0)) / features.std(0)

    def squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(2)

    def compute_kmeans_cost(seed):
        labels = np.random.default_rng(seed).integers(4, size=len(points))
        for _ in range(30):
            labels = squared_distances(labels).argmin(1)
        return squared_distances(labels).min(1).sum()

    cluster_labels = pdf["cluster"].to_numpy()
    assert set(cluster_labels) == {0, 1, 2, 3}
    assert (
        squared_distances(cluster_labels).argmin(1) == cluster_labels
    ).mean() >= 0.95
    assert squared_distances(cluster_labels).min(1).sum() <= 1.25 * min(
        map(compute_kmeans_cost, range(200))
    )


@pytest.mark.parametrize("profiles", [1, 4])
def test_few_distinct_climates_each_get_a_cluster(spark, profiles):
    temperatures = [10.0 * n for n in range(profiles)] + [0.0] * 40
    rows = [
        reading(at=(float(n), 0.0), t=t, h=33.3) for n, t in enumerate(temperatures)
    ] * 24
    clusters = (
        climates.cluster_climates(make_df(spark, rows, "readings"))
        .select("cluster")
        .distinct()
    )
    assert clusters.count() == profiles


def assert_near_direct_solution(offsets, links):
    stations = sorted({link[:2] for link in links} | {link[2:4] for link in links})
    station_index = {station: i for i, station in enumerate(stations)}
    incidence = np.zeros((len(links), len(stations)))
    for row, link in enumerate(links):
        incidence[row, [station_index[link[:2]], station_index[link[2:4]]]] = 1, -1
    expected_offsets = np.linalg.solve(
        incidence.T @ incidence + np.eye(len(stations)),
        incidence.T @ [link[4] for link in links],
    )
    actual = sorted(collect_rows(offsets))
    assert [row[:2] for row in actual] == stations
    assert [row[2] for row in actual] == list(np.abs(incidence).sum(0))
    assert [row[3] for row in actual] == pytest.approx(expected_offsets, abs=0.04)


def test_station_offsets_match_direct_solution(spark, data_dir):
    _, links = run_sql(load_statement("station_links"), data_dir)
    assert_near_direct_solution(queries.fit_station_bias(spark, data_dir), links)


def test_offsets_converge_for_clique_with_attached_chain(spark):
    rng = random.Random(31)
    pairs = [(a, b) for a in range(80) for b in range(a)] + [
        (n, n + 1) for n in range(79, 110)
    ]
    links = [(float(a), 0.0, float(b), 0.0, rng.gauss(3, 5)) for a, b in pairs]
    schema = ", ".join(f"{name} double" for name in (*STATION, *OTHER, "difference"))
    assert_near_direct_solution(
        calibration.solve_offsets(make_df(spark, links, schema)), links
    )


def test_detects_injected_faults_and_onset_dates_without_flagging_gusty_site(
    spark, tmp_path
):
    rng = random.Random(37)
    positions = [(45 + y / 25, 7 + x / 25) for y, x in product(range(5), repeat=2)]
    rows = []
    for (station_id, position), hour in product(
        enumerate(positions[:-1]), range(20 * 24)
    ):
        day = hour / 24
        t, h, w = (base + 8 * math.sin(day) + rng.gauss(0, 1) for base in (55, 60, 15))
        if station_id == 0:
            t += 6
        elif station_id == 6 and day >= 12:
            h -= 15
        elif station_id == 12:
            t += max(0, day - 8)
        elif station_id == 18 and 5 <= day < 7:
            t, h, w = 50.0, 60.0, 15.0
        elif station_id == 4 and day >= 14 and hour % 2:
            w = -999.0
        elif station_id == 2:
            w += 8 + 6 * math.sin(2 * day)
        elif station_id == 20 and day >= 15:
            continue
        elif station_id in (8, 16) and hour % 24 >= 6 and (station_id == 8 or day >= 9):
            continue
        elif station_id == 8 and day >= 10 and hour % 2:
            h = None
        row = reading((hour + 12) * 60, position, t, h, w)
        rows.append(
            ("clock not set", *row[1:]) if station_id == 10 and day >= 13 else row
        )
    rows += [
        (f"2036-02-07T{hour:02}:00:00", *positions[20], 50.0 + hour, 60.0, 15.0)
        for hour in range(24)
    ]
    stations = [
        (station_id, 1, *position) for station_id, position in enumerate(positions)
    ]
    faults = queries.diagnose_sensor_faults(
        spark, write_tables(tmp_path, readings=rows, stations=stations)
    ).collect()

    assert [fault.severity for fault in faults] == sorted(
        (fault.severity for fault in faults), reverse=True
    )
    detected = {
        (f.station_id, f.fault, f.measure): (
            (f.since - date(2025, 1, 4)).days,
            f.magnitude,
        )
        for f in faults
    }
    injected = {
        (0, "miscalibrated", "temperature"): (0, 6),
        (6, "miscalibrated", "humidity"): (12, -15),
        (12, "drifting", "temperature"): (8, 11.5),
        (18, "frozen", None): (5, 47),
        (4, "failing", None): (14, 0.5),
        (20, "silent", None): (15, 5),
        (8, "intermittent", None): (0, 0.75),
        (8, "failing", None): (10, 0.5),
        (16, "intermittent", None): (9, 0.75),
        (10, "bad_clock", None): (13, 7),
        (24, "never_heard", None): (0, 20),
    }
    assert {key[0] for key in detected} == {key[0] for key in injected}
    assert (10, "silent", None) not in detected
    for key, expected in injected.items():
        assert detected[key] == pytest.approx(expected, abs=1)
