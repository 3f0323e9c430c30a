"""Boundary cases for each report query, with manually calculated expected results."""

import base64
import json
from datetime import date, timedelta

import pytest

from embergrid.plans.registry import all_queries
from tests.support import NOON, assert_same_rows, payload, reading, record, write_tables

DAY = 24 * 60
HERE = (45.61, -78.02)
NEXT_DOOR = (45.62, -78.03)
AWAY = (45.9, -78.5)
REGION = "45.6_-78.0"
# At 25 degrees and 85% humidity the root term is 0.5, so the FFWI reduces to (1 + wind) / 0.6004.
TEMPERATURE, HUMIDITY = 25.0, 85.0


def reading_with_ffwi(ffwi: float, minutes: float = 0, at=HERE) -> tuple:
    """Build a reading with the given FFWI, plus an epsilon so rounding never drops it below a threshold."""
    return reading(minutes, at, TEMPERATURE, HUMIDITY, ffwi * 0.6004 - 1 + 1e-10)


def day(offset: int) -> date:
    return NOON.date() + timedelta(days=offset)


def after(minutes: float):
    return NOON + timedelta(minutes=minutes)


def encoded(content: bytes) -> dict:
    return {"recordId": "r", "data": base64.b64encode(content).decode()}


def make_log_line(line_number: int, text: str) -> tuple:
    return "a.log", line_number, 7, json.dumps({"Data": text})


def make_notification(notification_id: int, object_key: str) -> tuple:
    return (
        notification_id,
        after(notification_id),
        [{"s3": {"object": {"key": object_key}}}],
    )


UNSCORED_READING = reading(t=-40.0, h=60.0)

# Query name -> (synthetic input tables, columns to compare, expected rows).
CASES = {
    "top_risk_regions": (
        {
            "readings": [
                reading_with_ffwi(30, at=(float(n), 0.0)) for n in range(10, 21)
            ]
            + [reading_with_ffwi(31, at=(50.0, 0.0))]
        },
        "place region",
        [(1, "50.0_0.0"), *((n - 8, f"{n}.0_0.0") for n in range(10, 19))],
    ),
    "risk_rollup": (
        {
            "readings": [
                reading_with_ffwi(50),
                reading_with_ffwi(20),
                reading_with_ffwi(20, -3 * DAY),
                reading(at=(91.0, 0.0)),
            ]
        },
        "area period reading_count station_count high_readings mean_ffwi",
        [
            (area, *period_metrics)
            for area in (REGION, "45_-79", "all")
            for period_metrics in (
                *((period, 2, 1, 1, 35.0) for period in ("2025-01-03", "2025-01")),
                *((period, 1, 1, 0, 20.0) for period in ("2024-12-31", "2024-12")),
                ("all", 3, 1, 1, 30.0),
            )
        ],
    ),
    "rolling_week_risk": (
        {
            "readings": [
                reading_with_ffwi(10),
                reading_with_ffwi(10),
                reading_with_ffwi(40, 6 * DAY),
                reading_with_ffwi(60, 7 * DAY),
            ]
        },
        "event_date previous_ffwi week_ffwi week_days",
        [(day(0), None, 10.0, 1), (day(6), None, 20.0, 2), (day(7), 40.0, 50.0, 2)],
    ),
    "diurnal_profile": (
        {
            "readings": [
                reading_with_ffwi(50),
                reading_with_ffwi(49, DAY + 59.99),
                reading_with_ffwi(10, 60),
                UNSCORED_READING,
            ]
        },
        "hour_of_day reading_count mean_ffwi high_share",
        [(12, 2, 49.5, 0.5), (13, 1, 10.0, 0.0)],
    ),
    "high_risk_streaks": (
        {
            "readings": [
                reading_with_ffwi(ffwi, offset * DAY)
                for offset, ffwi in enumerate([30, 45, 30, 29.9, 40, 40, None, 40])
                if ffwi
            ]
        },
        "first_date last_date days peak_ffwi",
        [(day(0), day(2), 3, 45.0)],
    ),
    "daily_region_extremes": (
        {
            "readings": [
                reading_with_ffwi(60, 9),
                reading_with_ffwi(60, 5, NEXT_DOOR),
                reading(t=80.0, h=0.0, w=50.0),
            ]
        },
        "max_temperature min_humidity max_wind_speed peak_ffwi peak_time peak_latitude",
        [(80.0, 0.0, 50.0, 60.0, after(5), NEXT_DOOR[0])],
    ),
    "published_index_comparison": (
        # Dry air at 0 degrees in a 30 mph wind: moisture 0.03229, damping 0.997849, sqrt(901) / 0.3002.
        {"readings": [reading(t=0.0, h=0.0, w=30.0), UNSCORED_READING]},
        "reading_count mean_ffwi round(mean_standard,2) both_high only_ffwi_high only_standard_high",
        [(1, 0.0, 99.77, 0, 0, 1)],
    ),
    "range_filter_loss": (
        {
            "readings": [
                reading_with_ffwi(30),
                *(reading(t=t, h=100.0) for t in (80.0, 130.0, 130.1)),
                reading_with_ffwi(9, DAY),
            ]
        },
        "event_date valid_readings hot_readings kept_ffwi widened_ffwi",
        [(day(0), 2, 1, 15.0, 10.0)],
    ),
    "clamped_score_effect": (
        {
            "readings": [
                reading(h=100.0),
                reading(t=80.0, h=99.0, w=50.0),
                reading_with_ffwi(20),
                UNSCORED_READING,
            ]
        },
        "reading_count at_zero at_hundred unscored mean_ffwi mean_inside",
        [(4, 1, 1, 1, 40.0, 20.0)],
    ),
    "approx_region_summary": (
        {
            "readings": [
                *(reading(t=t) for t in (1.0, 2.0, 3.0, 4.0, 99.0)),
                reading(at=(None, 1.0)),
            ]
        },
        "region reading_count MedianTemperature",
        [(REGION, 4, 2.0), (None, 1, 65.0)],
    ),
    "approx_weekly_percentiles": (
        {
            "readings": [
                *(reading_with_ffwi(10 + n, n % 3 * DAY) for n in range(1, 11)),
                reading_with_ffwi(70, 2 * DAY + 720),
            ]
        },
        "week_start reading_count p50_ffwi p90_ffwi p97_ffwi",
        [(day(-4), 10, 15.0, 19.0, 20.0), (day(3), 1, 70.0, 70.0, 70.0)],
    ),
    "approx_active_stations": (
        {
            "readings": [
                reading(),
                reading(t=99.0),
                reading(6 * DAY, AWAY),
                reading(7 * DAY, AWAY),
            ]
        },
        "event_date reading_count day_stations week_stations",
        [(day(0), 2, 1, 1), (day(6), 1, 1, 2), (day(7), 1, 1, 1)],
    ),
    "approx_heavy_senders": (
        {
            "readings": [reading()] * 97
            + [reading(at=AWAY)] * 2
            + [reading(at=NEXT_DOOR)]
        },
        "latitude estimated_readings total_readings",
        [(HERE[0], 97, 100), (AWAY[0], 2, 100)],
    ),
    "all_sources_daily_risk": (
        {
            "readings": [reading_with_ffwi(10)] * 2,
            "stream_records": [
                record(1, 0, ("2025-01-03 13:00:00+01:00", *reading_with_ffwi(10)[1:]))
            ],
            "agent_log_lines": [make_log_line(1, payload(reading_with_ffwi(20)))],
            "delivery_batches": [
                (
                    1,
                    NOON,
                    [
                        encoded(payload(reading_with_ffwi(ffwi)).encode())
                        for ffwi in (20, 60)
                    ],
                )
            ],
        },
        "reading_count not_in_history mean_ffwi",
        [(3, 2, 30.0)],
    ),
    "station_gaps": (
        {"readings": [reading(0), reading(180, t=99.0), reading(375)]},
        "gap_start gap_end gap_hours",
        [(after(180), after(375), 3.25)],
    ),
    "stuck_sensor_runs": (
        {
            "readings": [
                reading(n * 600, t=t)
                for n, t in enumerate([1.0] * 5 + [2.0] * 6 + [1.0])
            ]
            * 2
        },
        "first_time last_time reading_count temperature",
        [(after(3000), after(6000), 6, 2.0)],
    ),
    "temperature_spikes": (
        {
            "readings": [
                reading(minutes, t=t)
                for minutes, t in {
                    0: 9.0,
                    120: 21.5,
                    240: 9.0,
                    250: 21.0,
                    260: 9.5,
                    381: 70.0,
                }.items()
            ]
        },
        "event_time previous_temperature next_temperature",
        [(after(120), 9.0, 9.0)],
    ),
    "resample_station_hours": (
        {"readings": [reading(-30, t=10.0), reading(150, t=70.0), reading(360, t=5.0)]},
        "grid_time temperature",
        [(after(0), 20.0), (after(60), 40.0), (after(120), 60.0), (after(360), 5.0)],
    ),
    "hours_at_high_risk": (
        {
            "readings": [
                reading_with_ffwi(20, 0),
                reading_with_ffwi(50, 690),
                reading_with_ffwi(10, 690),
                reading_with_ffwi(20, 735),
            ]
        },
        "event_date covered_hours high_hours weighted_ffwi",
        [(day(0), 1.5, 0.5, 30.0), (day(1), 1.25, 0.25, 26.0)],
    ),
    "explain_risk_change": (
        # Starting from 100% humidity: the humidity change alone adds 20, the wind change alone 0, and both 60.
        {
            "readings": [
                (*reading_with_ffwi(20, 50)[:4], 100.0, reading_with_ffwi(20)[5]),
                reading_with_ffwi(80, DAY),
                reading_with_ffwi(60, DAY + 9),
            ]
        },
        "event_date pairs ffwi_change temperature_effect humidity_effect wind_effect",
        [(day(1), 1, 60.0, 0.0, 40.0, 20.0)],
    ),
    "reconcile_logs_with_stream": (
        {
            "agent_log_lines": [
                *(
                    make_log_line(n, text)
                    for n, text in enumerate(["a", "b", "c", None])
                ),
                make_log_line(0, "a"),
            ],
            "stream_records": [
                (n, NOON, "1", text)
                for n, text in enumerate(["a", "b", "b", "c ", None])
            ],
        },
        "total_lines unusable missing arrived_once arrived_again",
        [(4, 1, 1, 1, 1)],
    ),
    "payload_key_census": (
        {
            "stream_records": [
                (n, after(n), "1", text)
                for n, text in enumerate(
                    ['{"a":1,"a":"1"}', '{"a":"","A":{"b":1}}', "[]"]
                )
            ]
        },
        "field_name json_type records last_arrival",
        [("a", "string", 2, after(1)), ("A", "object", 1, after(1))],
    ),
    "ingest_lag_profile": (
        {
            "stream_records": [
                *(record(n, 0, reading(-n)) for n in (-1, 0, 120, 121)),
                (9, NOON, "1", None),
            ]
        },
        "records untimed early late median_lag_us p99_lag_us",
        [(5, 1, 1, 1, 0, 121 * 60_000_000)],
    ),
    "partition_key_load": (
        {
            "stream_records": [
                *((n, after(n / 2), "1", "é") for n in range(4)),
                (9, NOON, "01", None),
            ]
        },
        "partition_key share payload_bytes peak_minute peak_records",
        [("1", 0.8, 8, NOON, 2), ("01", 0.2, 0, NOON, 1)],
    ),
    "station_clock_offsets": (
        {
            "stream_records": [
                record(1, 0, reading(2)),
                record(2, 0, reading(-121)),
                record(3, 0, reading(0, AWAY)),
            ]
        },
        "latitude median_lag_us early late clock_fast",
        [(HERE[0], -120_000_000, 1, 1, True), (AWAY[0], 0, 0, 0, False)],
    ),
    "resend_delay_profile": (
        {
            "stream_records": [
                record(100 * n + attempt, minutes, reading(n))
                for n, arrivals in enumerate(
                    [(0,), (0, 1), (0, 1, 2), (0, 2.01), (0, 4)]
                )
                for attempt, minutes in enumerate(arrivals)
            ]
        },
        "within_minutes payloads resends",
        [(1, 1, 1), (2, 1, 2), (4, 2, 2)],
    ),
    "delivery_failure_causes": (
        {
            "delivery_batches": [
                (
                    1,
                    NOON,
                    [
                        {},
                        {"data": "<>"},
                        *map(
                            encoded,
                            [b"\xff", b"[]", b"{}", payload(reading()).encode()],
                        ),
                    ],
                ),
                (2, after(59), [None, None]),
            ]
        },
        "cause records invocations",
        [
            ("no_data", 3, 2),
            *(
                (cause, 1, 1)
                for cause in ("not_base64", "not_utf8", "not_json_object", "no_index")
            ),
        ],
    ),
    "notification_coverage": (
        {
            "readings": [reading(), reading(DAY), reading(2 * DAY, t=99.0)],
            "file_notifications": [
                make_notification(n, f"year=2025/month=01/day={n}/f")
                for n in (3, 3, 5, 32)
            ],
        },
        "event_date reading_count notifications state",
        [
            (day(0), 1, 1, "served"),
            (day(1), 1, 0, "never_notified"),
            (day(2), 0, 1, "no_readings"),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(side_by_side, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cases")

    def check_query(name):
        tables, columns, expected = CASES[name]
        result_df = all_queries()[name](spark, write_tables(base_dir / name, **tables))
        assert_same_rows(result_df.selectExpr(*columns.split()), expected)

    return side_by_side(test_case, check_query)


@pytest.mark.parametrize("name", CASES)
def test_case(request, outcomes, name):
    outcomes[request.node.callspec.id].result()
