"""Synthetic input tables for a small station network, covering edge cases and malformed rows."""

import base64
import json
import math
import random
from datetime import timedelta
from pathlib import Path

from tests.support import NOON, payload, reading, write_tables

_POSITIONS = [
    *[(45.61, -78.02), (45.62, -78.03), (45.55, -77.95), (45.7, -78.1)] * 6,
    (0.0, 0.0),
    (-0.0, -0.04),
    (90.0, 180.0),
    (-90.0, -180.0),
    (999.0, 999.0),
    (math.nan, 1.0),
    (None, 1.0),
    (None, None),
]
_TIMESTAMPS = [
    None,
    "",
    "clock not set",
    "2025-02-30T00:00:00",
    "0987-06-05T04:03:02.000001",
    "1582-10-10T00:00:00",
    "1969-12-31T23:59:59.5",
    "9998-12-31 23:30:00Z",
    " 2025-01-02T00:10:00.1234567+05:30 ",
]
_VALUES = [
    None,
    math.nan,
    math.inf,
    -999.0,
    -80.0,
    -0.0,
    0.0,
    50.0,
    80.0,
    80.01,
    100.0,
    130.0,
]
_OBJECT_KEYS = [
    None,
    "s/_SUCCESS",
    "s/year%3D2025/month%3D01/day%3D02/a",
    "s/year=2025/month=01/day=02/a",
    "re+run%/%qx%EA/year=0987/month=6/day=5/b",
    "s/year=2025/month=14/day=037/c",
]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write the six input tables to ``output_dir`` and return its path."""
    rng = random.Random(41)

    def random_reading(minutes: float) -> tuple:
        dryness = 30 + 20 * math.sin(minutes / 2000) + rng.randrange(-5, 6)
        row = list(
            reading(
                minutes,
                rng.choice(_POSITIONS),
                rng.uniform(40, 75),
                100 - dryness,
                rng.uniform(5, 30),
            )
        )
        if rng.random() < 0.05:
            row[0] = rng.choice(_TIMESTAMPS)
        if rng.random() < 0.15:
            row[rng.randrange(3, 6)] = rng.choice(_VALUES)
        if rng.random() < 0.03:
            row[3:5] = -40.0, 60.0
        return tuple(row)

    def random_payload(minutes: float) -> str | None:
        text = payload(
            random_reading(minutes),
            **rng.choice(({}, {}, {"ffwi": 3, "unit": {"solar": True}})),
        )
        return rng.choice(
            [text] * 30 + [None, "", "{}", "null", text[:40], text * 2, f" {text}\n"]
        )

    def shuffle_with_duplicates(rows: list) -> list:
        return rng.sample(rows, len(rows)) + rng.choices(rows, k=len(rows) // 10)

    def after_noon(minutes: float):
        return NOON + timedelta(minutes=minutes)

    def random_array(make_element) -> list | None:
        return rng.choice(
            [
                None,
                [],
                [None],
                *([make_element() for _ in range(size)] for size in (1, 2, 9, 30)),
            ]
        )

    def random_delivery_record() -> dict:
        data = base64.b64encode((random_payload(0) or "").encode()).decode()
        return {
            "recordId": rng.choice([None, *"abcdefgABCDEFG"]),
            "data": rng.choice([data] * 9 + [None, "<>"]),
        }

    def random_s3_event() -> dict:
        s3_object = {
            "key": rng.choice(_OBJECT_KEYS),
            "size": rng.choice([None, 5, 2**20]),
        }
        return {
            "s3": {"bucket": rng.choice([None, {"name": "b"}]), "object": s3_object}
        }

    arrival_minutes = [rng.randrange(0, 3000, 10) for _ in range(600)]
    messages = shuffle_with_duplicates(
        [(minutes, random_payload(minutes)) for minutes in arrival_minutes]
    )
    lines = [
        json.dumps({"Data": text, "PartitionKey": "7"}) for _, text in messages[:80]
    ]
    lines += [
        None,
        "",
        "# logger restarted",
        lines[0] + "\r",
        json.dumps({"Data": payload(reading(1))}),
    ]
    return write_tables(
        output_dir,
        readings=shuffle_with_duplicates(
            [random_reading(rng.randrange(-12_000, 600, 10)) for _ in range(3000)]
        ),
        stream_records=[
            (-n, after_noon(m), rng.choice(("1", "01", "")), text)
            for n, (m, text) in enumerate(messages)
        ],
        agent_log_lines=shuffle_with_duplicates(
            [(f"{n % 3}.log", n, n % 2, line) for n, line in enumerate(lines)]
        ),
        delivery_batches=[
            (n, after_noon(n % 4), random_array(random_delivery_record))
            for n in range(20)
        ],
        file_notifications=shuffle_with_duplicates(
            [(n, after_noon(n % 4), random_array(random_s3_event)) for n in range(30)]
        ),
        stations=[
            (n, 1, *position)
            for n, position in enumerate([*_POSITIONS[20:], _POSITIONS[0], (1.0, 1.0)])
        ],
    )
