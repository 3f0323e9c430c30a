"""Tests for quarantine redrive, archive retention and data quality checks on historical readings."""

import json
import random
import re

import pytest

from embergrid.operators import upkeep, vetting
from embergrid.sources.partitioned import PartitionedTable
from embergrid.sources.tables import load
from embergrid.streaming import ingest
from tests.live import FileStreamSource
from tests.support import (
    NOON,
    assert_same_rows,
    data_files,
    make_df,
    payload,
    reading,
    record,
    collect_rows,
)

DAY = 24 * 60
VALID_PAYLOAD = payload(reading())
PAYLOAD_KEYS = (
    "timestamp",
    "latitude",
    "longitude",
    "temperature",
    "humidity",
    "windspeed",
)
# Synthetic malformed payloads, mapped to the positions of their recoverable readings.
PAYLOAD_CASES = {
    json.dumps({"Data": VALID_PAYLOAD, "PartitionKey": "1"}): [0],
    json.dumps({"Data": json.dumps({"Data": VALID_PAYLOAD})}): [],
    json.dumps({"data": VALID_PAYLOAD}): [],
    json.dumps({"Data": f"[{VALID_PAYLOAD}]"}): [0],
    f"[1, {VALID_PAYLOAD}, null, {json.dumps(VALID_PAYLOAD)}, [{VALID_PAYLOAD}], {{}}, {VALID_PAYLOAD}]": [
        1,
        6,
    ],
    f' {VALID_PAYLOAD}\n{{"a": "}}{{"}}{VALID_PAYLOAD} ': [0, 2],
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}": [],
    f"[{VALID_PAYLOAD}{VALID_PAYLOAD}]": [],
    f"[{VALID_PAYLOAD}][{VALID_PAYLOAD}]": [],
    f"[{VALID_PAYLOAD}] x": [],
    f"{VALID_PAYLOAD}{VALID_PAYLOAD}]}}": [],
    f'{VALID_PAYLOAD},"__embergrid_frame"]}}': [],
    VALID_PAYLOAD + VALID_PAYLOAD[:30]: [],
    VALID_PAYLOAD.replace('"', "'"): [],
    VALID_PAYLOAD.replace("windSpeed", "WINDSPEED"): [0],
    VALID_PAYLOAD.replace("windSpeed", "windſpeed"): [],
    VALID_PAYLOAD.replace("}", ', "Humidity": 101}'): [],
    VALID_PAYLOAD.replace("25.0", '"2.5e1"'): [0],
    **{
        VALID_PAYLOAD.replace("45.61", invalid): []
        for invalid in ('" 45"', '"NaN"', '"045"', '"45\\n"', "true", "[45]")
    },
    "[]": [],
    "": [],
    None: [],
}


def reference_decode(text):
    """Yield the expected (pos, *reading) rows for a payload using Python's JSON decoder."""

    def parse_json_values(source):
        values = []
        remaining = (source or "").strip(" \t\r\n")
        try:
            while remaining:
                value, end = json.JSONDecoder(object_pairs_hook=tuple).raw_decode(
                    remaining
                )
                values, remaining = [*values, value], remaining[end:].lstrip(" \t\r\n")
        except ValueError:
            return []
        return values

    values = parse_json_values(text)
    if (
        len(values) == 1
        and isinstance(values[0], tuple)
        and isinstance(dict(values[0]).get("Data"), str)
    ):
        values = parse_json_values(dict(values[0])["Data"])
    is_array = len(values) == 1 and isinstance(values[0], list)
    items = (
        values[0]
        if is_array
        else values * all(isinstance(value, tuple) for value in values)
    )
    for pos, item in enumerate(items):
        fields = (
            {key.lower(): value for key, value in item if key.isascii()}
            if isinstance(item, tuple)
            else {}
        )
        ts, *numbers = map(fields.get, PAYLOAD_KEYS)
        is_number = re.compile(
            r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
        ).fullmatch
        numbers = [
            float(n) if type(n) is int or (isinstance(n, str) and is_number(n)) else n
            for n in numbers
        ]
        if (
            all(n is None or isinstance(n, float) for n in numbers)
            and None not in numbers[2:]
        ):
            if (
                abs(numbers[2]) <= 80
                and 0 <= numbers[3] <= 100
                and 0 <= numbers[4] <= 50
            ):
                yield pos, (
                    ts if ts is None or isinstance(ts, str) else json.dumps(ts)
                ), *numbers


def test_recovered_readings_match_python_decoder(spark, data_dir):
    assert {
        text: [row[0] for row in reference_decode(text)] for text in PAYLOAD_CASES
    } == PAYLOAD_CASES
    rng = random.Random(53)
    texts = [
        *PAYLOAD_CASES,
        *(
            text
            for (text,) in collect_rows(
                load(spark, data_dir, "stream_records").select("payload")
            )
        ),
    ]
    for text in [text for text, positions in PAYLOAD_CASES.items() if positions] * 150:
        offset = rng.choice([match.start() for match in re.finditer(r"[][{}, ]", text)])
        texts.append(
            text[:offset]
            + rng.choice(["", *'[]{}," '])
            + text[offset + rng.randrange(2) :]
        )
    recovered = upkeep.recover_readings(
        make_df(spark, enumerate(texts), "n int, payload string")
    ).drop("payload")
    assert_same_rows(
        recovered,
        [(n, *row) for n, text in enumerate(texts) for row in reference_decode(text)],
    )


@pytest.fixture
def cut_off(monkeypatch):
    """Run a job with a failure injected after it writes rows to the target table."""

    def run_with_failure(job, *args):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(PartitionedTable, "_apply", lambda *args: 1 / 0)
            job(*args)

    return run_with_failure


def test_interrupted_redrive_recovers_and_can_empty_a_partition(
    spark, tmp_path, cut_off
):
    rows = [
        record(1, 0, reading()),
        (2, NOON, "1", "torn {"),
        (3, NOON, "1", VALID_PAYLOAD * 2),
    ]
    rows.append((*record(4, DAY, reading())[:3], f"[{VALID_PAYLOAD}]"))
    readings, quarantine = ingest.split_rejects(
        FileStreamSource(spark, tmp_path).land(rows), str(tmp_path / "output")
    )
    cut_off(upkeep.redrive, quarantine, readings)
    for _ in range(2):
        upkeep.redrive(quarantine, readings)
        assert_same_rows(
            readings.read().select("sequence_no", "pos"),
            [(1, None), (3, 0), (3, 1), (4, 0)],
        )
        assert collect_rows(quarantine.read().select("sequence_no", "payload")) == [
            (2, "torn {")
        ]


def test_interrupted_expiry_recovers_and_preserves_recent_partitions(
    spark, tmp_path, cut_off
):
    days = [(0, 0), (1, 1), (2, 1), (3, 3)]
    rows = [
        record(n, arrival_day * DAY, reading(event_day * DAY))
        for n, (arrival_day, event_day) in enumerate(days)
    ]
    archive = ingest.archive_records(
        FileStreamSource(spark, tmp_path).land([*rows, (9, NOON, "1", None)]),
        f"{tmp_path}/live",
    )
    cold = ingest.archive_table(spark, f"{tmp_path}/cold")
    recent_files = {
        path for path in data_files(archive.stored.path) if "day=6" in path.parts
    }
    cut_off(upkeep.expire, archive, cold, 2)
    for _ in range(2):
        upkeep.expire(archive, cold, 2)
        assert_same_rows(
            upkeep.retention_report(archive.stored.read(), cold.read()).drop(
                "year", "month", "oldest_kept"
            ),
            [
                (3, 0, 1, "dropped"),
                (4, 1, 1, "trimmed"),
                (6, 1, 0, "untouched"),
                (None, 0, 1, "dropped"),
            ],
        )
    assert spark.sql(
        f"SHOW PARTITIONS {archive.name}"
    ).count() == 2 and recent_files < data_files(archive.stored.path)


def test_readings_are_classified_by_first_matching_quality_rule(spark, tmp_path):
    stuck_station = (10.0, 10.0)
    spike_station = (20.0, 20.0)
    cases = [
        (reading(t=99.0, at=(None, None)), "invalid"),
        (reading(at=(91.0, 0.0)), "unplaced"),
        (("clock not set", *reading()[1:]), "unplaced"),
        *(
            (reading(minutes, stuck_station), "stuck")
            for minutes in (0, 0.1, 0.2, 30, 3000, 3000.1)
        ),
        (reading(30, stuck_station), "superseded"),
        (reading(30, stuck_station, t=1.0), "superseded"),
        *(
            (reading(minutes, stuck_station, t=66.0), "trusted")
            for minutes in (-0.1, 3000.2)
        ),
        *(
            (reading(60 * n, spike_station, t), v)
            for n, (t, v) in enumerate([(50.0, "trusted"), (63.0, "spike")])
        ),
        (reading(120, spike_station, 50.0), "trusted"),
        *((reading(at=(30 + n / 100, 30.0), t=50.0), "trusted") for n in range(3)),
        (reading(at=(30.03, 30.0), t=58.5), "suspect"),
    ]
    readings = make_df(spark, [row for row, _ in cases], "readings")
    vetting.publish_trusted(
        make_df(spark, [reading(-0.1 + 3000, stuck_station, t=99.0)], "readings"),
        str(tmp_path),
    )
    trusted, review = vetting.publish_trusted(readings, str(tmp_path))
    for table, is_trusted in ((trusted, True), (review, False)):
        expected = [
            (*row, verdict)
            for row, verdict in cases
            if (verdict == "trusted") == is_trusted
        ]
        assert_same_rows(table.read().select(*readings.columns, "verdict"), expected)
