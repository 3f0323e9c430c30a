"""Test parsing of payloads, envelopes, delivery records and object keys against Python's decoders.

All malformed input in this module is synthetic.
"""

import base64
import json
import math
import random
import re
from collections import Counter
from urllib.parse import unquote

import pytest

from embergrid.operators import audits, enrichment, notifications
from embergrid.operators.readings import (
    READING_COLUMNS,
    parse_readings,
    unwrap_envelopes,
)
from embergrid.plans.intake.queries import enrich_delivery_records
from embergrid.plans.readings.queries import publish_readings
from embergrid.sources.tables import load
from tests.support import (
    NOON,
    assert_same_rows,
    make_df,
    payload,
    reading,
    collect_rows,
    write_tables,
)

NUMERIC_KEYS = ("latitude", "longitude", "temperature", "humidity", "windSpeed")
VALID_PAYLOAD = payload(reading())
UNCLOSED_PAYLOAD = VALID_PAYLOAD[:-1]

PAYLOADS = [
    VALID_PAYLOAD,
    f" \n{VALID_PAYLOAD}\r\n",
    "{}",
    None,
    "",
    "null",
    "12",
    '"text"',
    "uplink alive",
    VALID_PAYLOAD[:60],
    VALID_PAYLOAD * 2,
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    f"{VALID_PAYLOAD}]}} more",
    f'{VALID_PAYLOAD},null],"x":[1',
    f"[{VALID_PAYLOAD}]",
    "\ufeff" + VALID_PAYLOAD,
    VALID_PAYLOAD.replace('"', "'"),
    VALID_PAYLOAD.replace("windSpeed", "windspeed"),
    VALID_PAYLOAD.replace("humidity", "\\u0068umidity"),
    *(
        VALID_PAYLOAD.replace("65.0", value)
        for value in (
            "65",
            "6.5e1",
            "1e999",
            "NaN",
            "-Infinity",
            "null",
            '"65"',
            '"NaN"',
            '""',
            "true",
            "[65]",
        )
    ),
    *(
        VALID_PAYLOAD.replace("65.0", value)
        for value in ("+65", "065", "65.", ".5", "+INF", "-NaN", "+Infinity")
    ),
    *(
        VALID_PAYLOAD.replace('"2025-01-03T12:00:00"', timestamp)
        for timestamp in (
            "1735862400",
            "1735862400.5",
            '"1735862400"',
            "true",
            "null",
            '{"a":"1:2"}',
            '"|"',
        )
    ),
    *(
        f"{UNCLOSED_PAYLOAD}, {extra_fields}}}"
        for extra_fields in (
            '"temperature": "x"',
            '"temperature": "x", "temperature": 70',
            '"temperature": null',
            '"ffwi": 3',
            '"ffwi": null, "ffwi": {"ffwi": [1]}, "unit": {"ffwi": 2, "a": 1, "a": NaN}',
            '"\\u0066fwi": 3, "big": 123456789012345678901234567890123456789012, "x": -Infinity',
            '"ffwi": 1, "a|b": "12|", "|": "[x]", "": "", "s": "{\\"k\\": 1}", "t": "true", "n": "null"',
            '"ffwi": 1, "remark": "\\"B\\" \\\\ \\n Lüfter \\ud83d\\udd25 🔥", "e": [], "o": {}, "b": false',
            f'"ffwi": 1, "trace": {list(range(9000))}, "note": "{"x" * 50_000}"',
            '"other": +INF',
            '"other": "a\tb"',
            '"other": "\\12',
            "12: 3",
            "true: 3",
            "",
        )
    ),
]


def generate_corrupted_payloads(text: str, count: int) -> list[str]:
    rng = random.Random(7)
    tokens = [*'{}[]",:\\ -.e0|', "NaN", "null", '"ffwi"', ""]
    corrupted = []
    for _ in range(count):
        chars = list(text)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(chars))
            chars[start : start + rng.choice((0, 0, 1, 4))] = rng.choice(tokens)
        corrupted.append("".join(chars))
    return corrupted


@pytest.fixture(scope="module")
def payloads():
    return PAYLOADS + generate_corrupted_payloads(
        payload(reading(), ffwi=1, unit={"p": [1, math.nan], "s": 'a"b'}), 3000
    )


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def is_number(value) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def as_text(value) -> str | None:
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def to_canonical_json(value) -> str:
    return json.dumps(value, sort_keys=True)


def test_payload_parsing_matches_python_decoder(spark, payloads):
    def build_expected_row(text):
        fields = parse_json_object(text)
        numbers = (
            [fields.get(key) for key in NUMERIC_KEYS] if fields is not None else ["bad"]
        )
        if not all(value is None or is_number(value) for value in numbers):
            return (text, True, *[None] * 6)
        return (
            text,
            False,
            as_text(fields.get("timestamp")),
            *(v if v is None else float(v) for v in numbers),
        )

    records = make_df(spark, [(text,) for text in payloads], "payload string")
    assert_same_rows(parse_readings(records), map(build_expected_row, payloads))


def test_key_profile_counts_last_occurrence_of_each_key(spark, payloads):
    json_types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    expected = Counter(
        (key, json_types.get(type(value), "number"))
        for text in payloads
        for key, value in (parse_json_object(text) or {}).items()
    )
    profile = audits.profile_payload_keys(
        make_df(spark, [(0, NOON, "1", text) for text in payloads], "stream_records")
    )
    assert_same_rows(
        profile, [(*field, count, NOON, NOON) for field, count in expected.items()]
    )


def test_envelope_data_must_be_a_string(spark):
    envelope = json.dumps({"Data": VALID_PAYLOAD, "PartitionKey": "17"})
    lines = [
        envelope + "\r",
        envelope * 2,
        # Synthetic lines that spoof the parser's end sentinel, literally and with a Unicode escape.
        '{"Data":"x"},{"__embergrid_frame":"x"}]} junk',
        '{"Data":"x"},{"__emb\\u0065rgrid_frame":"x"}]} junk',
        json.dumps({"Data": VALID_PAYLOAD, "PartitionKey": 17, "load": math.nan}),
        json.dumps({"Data": json.loads(VALID_PAYLOAD)}),
        json.dumps({"data": VALID_PAYLOAD}),
        '{"Data": 5, "Data": ""}',
        '{"Data": "x", "Data": 5}',
        '{"Data": null}',
        "# logger restarted",
        None,
        *generate_corrupted_payloads(envelope, 500),
    ]

    def build_expected_row(line):
        fields = parse_json_object(line) or {}
        data = fields.get("Data")
        return (
            line,
            data if isinstance(data, str) else None,
            as_text(fields.get("PartitionKey")),
        )

    df = make_df(spark, [(line,) for line in lines], "line_text string")
    assert_same_rows(unwrap_envelopes(df), map(build_expected_row, lines))


def assert_enriched(input_record: dict | None, record_id, result, data, score) -> None:
    input_record = input_record or {"recordId": None, "data": None}
    assert record_id == input_record["recordId"]
    try:
        fields = (
            parse_json_object(
                base64.b64decode(input_record["data"], validate=True).decode()
            )
            or {}
        )
    except (TypeError, ValueError):
        fields = {}
    t, h, w = (
        fields.get(key) if is_number(fields.get(key)) else None
        for key in NUMERIC_KEYS[2:]
    )
    if h is None or w is None or (h < 100 and (t is None or (100 - h) + t == 0)):
        assert (result, data, score) == ("ProcessingFailed", input_record["data"], None)
        return
    text = base64.b64decode(data, validate=True).decode()
    assert result == "Ok" and 0 <= score <= 100
    assert to_canonical_json(json.loads(text)) == to_canonical_json(
        {**fields, "ffwi": score}
    )
    assert [key for key, _ in json.loads(text, object_pairs_hook=list)].count(
        "ffwi"
    ) == 1


def test_enrichment_preserves_other_payload_keys(spark, payloads):
    encoded = [
        base64.b64encode(text.encode()).decode()
        for text in payloads
        if text is not None
    ]
    not_utf8 = base64.b64encode(
        f'{UNCLOSED_PAYLOAD}, "r": "é"}}'.encode("latin-1")
    ).decode()
    malformed = [
        None,
        "<html>",
        encoded[0][:-1],
        encoded[0][:8] + "\r\n\r\n" + encoded[0][8:],
        "====",
        not_utf8,
    ]
    inputs = [
        {"recordId": str(i), "data": data} for i, data in enumerate(encoded + malformed)
    ] + [None]
    batches = make_df(
        spark, [(1, NOON, inputs), (2, NOON, []), (3, NOON, None)], "delivery_batches"
    )
    replies = enrichment.enrich_batches(batches)
    assert len(inputs) > 2 * enrichment.CHUNK_RECORDS
    assert_same_rows(
        replies.selectExpr("invocation_id", "size(records)"),
        [(1, len(inputs)), (2, 0), (3, 0)],
    )
    reply_rows = collect_rows(enrichment.explode_reply_records(replies))
    assert reply_rows[0][-1] == pytest.approx(17.321785)
    for _, position, *reply in reply_rows:
        assert_enriched(inputs[position], *reply)
    scores = [(position, score) for _, position, *_, score in reply_rows]
    assert_same_rows(
        enrichment.score_delivered_records(batches).select("pos", "ffwi"), scores
    )


def test_enrichment_returns_one_reply_per_delivered_record(spark, data_dir):
    pending = {
        (invocation_id, position): item
        for invocation_id, _, items in collect_rows(
            load(spark, data_dir, "delivery_batches")
        )
        for position, item in enumerate(items or [])
    }
    for invocation_id, position, *reply in collect_rows(
        enrich_delivery_records(spark, data_dir)
    ):
        assert_enriched(pending.pop((invocation_id, position)), *reply)
    assert not pending


def test_object_key_decoding_matches_python_unquote(spark):
    rng = random.Random(3)
    escapes = [
        "%",
        "+",
        "é",
        "a",
        "%2",
        "%25",
        "%C3",
        "%a9",
        "%E2",
        "%82",
        "%ED",
        "%A0",
        "%F0",
        "%9F",
        "%FF",
        "%E0",
    ]
    keys = [
        "out/year%3D2024/month%3d1%2Fday%3D5/p.parquet",
        "out/year=2024/month=01/day=05/of/year=2025/month=2/day=3",
        "a+b%zz/year=2024/month=14/day=037/p.parquet",
        "out/year%253D2024/month%253D1/day%253D5",
        "out/YEAR=2024/MONTH=1/DAY=5",
        "out/year=24/month=1/day=5",
        "out/year=٢٠٢٤/month=1/day=5",
        "",
        None,
        *("".join(rng.choices(escapes, k=6)) for _ in range(2000)),
    ]

    def build_expected_row(position, key):
        text = key and unquote(key)
        match = re.search(
            r"year=([0-9]{4})/month=([0-9][0-9]?)/day=([0-9][0-9]?)", text or ""
        )
        return (
            1,
            position,
            None,
            text,
            *(match.groups() + (200,) if match else (None, None, None, 400)),
        )

    event = (1, NOON, [{"s3": {"object": {"key": key}}} for key in keys] + [None])
    df = make_df(
        spark, [event, event, (2, NOON, None), (3, NOON, [])], "file_notifications"
    )
    assert_same_rows(
        notifications.decode(df),
        [build_expected_row(*item) for item in enumerate([*keys, None])],
    )


def test_published_readings_round_trip(spark, tmp_path):
    edge_cases = [
        (None, None, None, None, None, None),
        (
            '"NaN" ]\n\\ é',
            math.nan,
            math.inf,
            -math.inf,
            1e-320,
            1.2345678901234567e300,
        ),
        ("", 0.1 + 0.2, -0.0, 1e7, 2e-3, 100.0),
    ]
    rows = edge_cases + [reading()] * 20_000
    published = collect_rows(
        publish_readings(spark, write_tables(tmp_path, readings=rows))
    )
    assert Counter(repr(row[2:]) for row in published) == Counter(map(repr, rows))
    assert {tuple(json.loads(data)) for data, *_ in published} == {
        ("timestamp", *NUMERIC_KEYS)
    }
    key_counts = Counter(key for _, key, *_ in published)
    assert set(key_counts) == {str(key) for key in range(1, 101)} and max(
        key_counts.values()
    ) < 0.02 * len(rows)


def test_publishing_preserves_all_stored_readings(spark, tiny_dir):
    expected = collect_rows(load(spark, tiny_dir, "readings"))
    assert_same_rows(
        publish_readings(spark, tiny_dir).select(*READING_COLUMNS), expected
    )
