"""Test FFWI calculation, range validation, region assignment and timestamp parsing."""

import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from embergrid import session
from embergrid.functions.fire_index import register_ffwi
from embergrid.operators.readings import (
    MeasureBounds,
    filter_valid,
    has_index,
    with_event_time,
    with_ffwi,
    with_region,
)
from embergrid.operators.summary import daily_summary
from tests.support import assert_same_rows, make_df, reading, collect_rows

NAN, INF = math.nan, math.inf
MEASURES_SCHEMA = "temperature double, humidity double, wind_speed double"

INDEX_CASES = [
    (65.0, 40.0, 25.0, 17.321785),
    (75.0, 55.0, 10.0, 18.321119),
    (65.0, 40.0, 0.0, 0.666223),
    (60.0, 30.0, 25.0, 0.0),
    (70.0, 30.0, 25.0, 0.0),
    (60.0, 100.0, 25.0, 0.0),
    (80.0, 99.0, 50.0, 100.0),
    (65.0, 40.0, -5.0, 0.0),
    (-50.0, 70.0, 5.0, 39.973351),
    (-40.0, 60.0, 10.0, None),
    (None, 40.0, 25.0, None),
    (65.0, None, 25.0, None),
    (65.0, 100.0, None, None),
    (None, 100.0, 25.0, 0.0),
    (NAN, 40.0, 25.0, 0.0),
    (65.0, NAN, 25.0, 0.0),
    (65.0, 40.0, NAN, 0.0),
    (65.0, 40.0, INF, 100.0),
    (60.0, 30.0, INF, 0.0),
    (65.0, -INF, 25.0, 0.0),
]

TIMESTAMP_CASES = {
    "2024-01-05T10:00:00": datetime(2024, 1, 5, 10),
    "  2024-01-05 23:59:59.9999999 ": datetime(2024, 1, 5, 23, 59, 59, 999999),
    "2024-01-05T10:00:00.25Z": datetime(2024, 1, 5, 10, 0, 0, 250000),
    "2024-12-31T23:30:00-05:30 ": datetime(2025, 1, 1, 5),
    "1970-01-01T00:30:00.5+01:00": datetime(1969, 12, 31, 23, 30, 0, 500000),
    "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-02-29T00:00:00": datetime(2024, 2, 29),
    "0987-06-05T04:03:02": datetime(987, 6, 5, 4, 3, 2),
    **dict.fromkeys(
        [
            None,
            "",
            "2024",
            "2024-01-05",
            "2024-01-05T10:00",
            "2024-1-5T10:00:00",
            "2023-02-29T00:00:00",
            "2024-01-05T24:00:00",
            "2024-01-05T10:00:60",
            "2024-01-05T10:00:00.",
            "2024-01-05T10:00:00 UTC",
            "2024-01-05T10:00:00+0100",
            "2024-01-05T10:00:00+01:60",
            "2024-01-05T10:00:00\n",
            "0000-01-01T00:00:00",
        ]
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ffwi_matches_expected_values(spark, ansi):
    with session.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_same_rows(
            with_ffwi(make_df(spark, INDEX_CASES, MEASURES_SCHEMA)), INDEX_CASES
        )


def test_ffwi_sql_function_matches_expected_values(spark):
    register_ffwi(spark)
    cases = make_df(spark, INDEX_CASES, "a double, b double, c double")
    assert_same_rows(
        spark.sql("SELECT *, ffwi(a, b, c) FROM {cases}", cases=cases), INDEX_CASES
    )
    assert spark.sql("SELECT ffwi(65, 40, 25)").first()[0] == pytest.approx(17.321785)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(*[st.none() | st.floats() | st.floats(-100, 100)] * 3), min_size=40
    )
)
def test_ffwi_is_null_or_in_range(spark, rows):
    for *_, score in collect_rows(with_ffwi(make_df(spark, rows, MEASURES_SCHEMA))):
        assert score is None or 0 <= score <= 100


def test_has_index_matches_non_null_ffwi(spark):
    rows = [
        (float(t), float(h), 5.0) for t in range(-80, 81, 10) for h in range(0, 101, 10)
    ]
    results = collect_rows(
        with_ffwi(make_df(spark, rows, MEASURES_SCHEMA)).select("ffwi", has_index())
    )
    assert {(score is not None, has_ffwi) for score, has_ffwi in results} == {
        (True, True),
        (False, False),
    }


def test_filter_valid_keeps_boundary_values_and_drops_out_of_range_rows(spark):
    valid = [(-80.0, 0.0, 0.0), (80.0, 100.0, 50.0), (80.0, 100.0, 50.0)]
    invalid = [
        (80.01, 1.0, 1.0),
        (1.0, -0.01, 1.0),
        (1.0, 1.0, 50.01),
        (NAN, 1.0, 1.0),
        (1.0, None, INF),
    ]
    readings = make_df(spark, valid + invalid, MEASURES_SCHEMA)
    assert_same_rows(filter_valid(readings), valid)
    assert_same_rows(
        filter_valid(readings, MeasureBounds(temperature=(-80, 130))),
        valid + invalid[:1],
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamps_parse_as_utc_in_any_session_time_zone(spark, zone):
    with session.settings(spark, {"spark.sql.session.timeZone": zone}):
        parsed_df = with_event_time(
            make_df(
                spark, [(text,) for text in TIMESTAMP_CASES], "timestamp_text string"
            )
        )
        assert_same_rows(
            parsed_df,
            [
                (text, time, time and time.date())
                for text, time in TIMESTAMP_CASES.items()
            ],
        )


def test_region_names(spark):
    cases = [
        (45.55, -77.96, "45.6_-78.0"),
        (-0.04, -0.0, "0.0_0.0"),
        (-0.05, 0.05, "-0.1_0.1"),
        (999.0, 12345678.25, "999.0_12345678.3"),
        (NAN, -INF, "NaN_-Infinity"),
        (None, 1.0, None),
    ]
    assert_same_rows(
        with_region(make_df(spark, cases, "latitude double, longitude double")), cases
    )


def test_regions_use_decimal_half_up_rounding(spark):
    boundaries = [odd / 20 for odd in range(-3601, 3602, 2)]
    adjacent_floats = [
        math.nextafter(boundary, direction)
        for boundary in boundaries
        for direction in (-INF, INF)
    ]
    rng = random.Random(1)
    values = (
        boundaries
        + adjacent_floats
        + [n / 10 for n in range(-900, 900)]
        + [rng.uniform(-90, 90) for _ in range(999)]
    )

    def round_half_up(value: float) -> Decimal:
        return Decimal(repr(value)).quantize(Decimal("0.1"), ROUND_HALF_UP) + 0

    regions_df = with_region(
        make_df(
            spark,
            [(value, 0.0) for value in values],
            "latitude double, longitude double",
        )
    )
    assert [name for *_, name in collect_rows(regions_df)] == [
        f"{round_half_up(value)}_0.0" for value in values
    ]


def test_daily_summary_matches_hand_computed_values(spark):
    readings = [
        ("2024-01-05T10:00:00.250000", 45.61, -78.02, 65.0, 40.0, 25.0),
        ("2024-01-05T23:59:59.999999", 45.55, -77.96, 60.0, 30.0, 20.0),
        ("2024-01-06T00:00:00", 45.61, -78.02, 75.0, 55.0, 10.0),
        ("2024-01-06T00:05:00", 45.61, -78.02, -40.0, 60.0, 12.0),
        ("2024-01-05T10:00:00", 45.96, -77.55, 80.0, 99.0, 50.0),
        ("2024-01-05T10:00:00", 45.96, -77.55, 80.01, 40.0, 25.0),
        ("2024-01-05T10:00:00", None, -78.02, 65.0, 40.0, 0.0),
        ("2024-01-05T11:00:00", 45.61, None, 65.0, 40.0, 0.0),
        ("clock not set", 45.61, -78.02, -40.0, 60.0, 12.0),
    ]
    assert_same_rows(
        daily_summary(make_df(spark, readings, "readings")),
        [
            ("45.6_-78.0", 2024, 1, 5, 20.0, 60.0, 30.0, 8.660893),
            ("45.6_-78.0", 2024, 1, 6, 10.0, -40.0, 55.0, 18.321119),
            ("46.0_-77.6", 2024, 1, 5, 50.0, 80.0, 99.0, 100.0),
            (None, 2024, 1, 5, 0.0, 65.0, 40.0, 0.666223),
            ("45.6_-78.0", None, None, None, 12.0, -40.0, 60.0, None),
        ],
    )


def test_clamped_scores_can_be_excluded_from_the_mean(spark):
    readings = make_df(
        spark,
        [reading(), reading(t=60.0, h=30.0), reading(t=80.0, h=99.0, w=50.0)],
        "readings",
    )
    summary = daily_summary(readings, clamped_as_null=True).first()
    assert date(summary.year, summary.month, summary.day) == date(2025, 1, 3)
    assert summary.AverageFFWI == pytest.approx(17.321785)
