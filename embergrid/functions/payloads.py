"""Wire formats: JSON payloads for readings, and the keyed envelopes that wrap them.

Decoding first tries a fast path that parses with the declared schema. Input that fails it falls back
to tagged parsing, which handles NaN, nested objects, duplicate keys and type mismatches.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from embergrid.functions import json_text
from embergrid.functions.binding import as_column, bind, reusable

# Maps numeric payload keys to column names.
_NUMERIC_FIELDS = {
    "latitude": "latitude",
    "longitude": "longitude",
    "temperature": "temperature",
    "humidity": "humidity",
    "windSpeed": "wind_speed",
}
PAYLOAD_SCHEMA = "timestamp string, " + ", ".join(
    f"{key} double" for key in _NUMERIC_FIELDS
)
ENVELOPE_SCHEMA = "Data string, PartitionKey string"


def _reading_from_flat_fields(fields: Column) -> Column:
    timestamp = fields["timestamp"]
    # Only a JSON string value can both start with a digit and contain a colon.
    is_string = F.ascii(timestamp).between(ord("0"), ord("9")) & timestamp.contains(":")
    reading = F.struct(
        timestamp.alias("timestamp_text"),
        *(fields[key].alias(column) for key, column in _NUMERIC_FIELDS.items()),
        F.lit(True).alias("clock_is_string"),
        F.lit(False).alias("mistyped"),
    )
    return F.when(
        json_text.is_well_formed(fields) & (timestamp.isNull() | is_string), reading
    )


def _reading_from_tagged_fields(fields: Column) -> Column:
    numbers = {key: json_text.number_value(fields[key]) for key in _NUMERIC_FIELDS}
    type_mismatches = (
        numbers[key].isNull() & ~json_text.is_null(fields[key])
        for key in _NUMERIC_FIELDS
    )
    reading = F.struct(
        json_text.text_value(fields["timestamp"]).alias("timestamp_text"),
        *(numbers[key].alias(column) for key, column in _NUMERIC_FIELDS.items()),
        json_text.string_value(fields["timestamp"])
        .isNotNull()
        .alias("clock_is_string"),
        reduce(or_, type_mismatches).alias("mistyped"),
    )
    return F.when(fields.isNotNull(), reading)


@reusable
def skim_payload(payload: Column | str) -> Column:
    """Parse a payload with the declared schema, as the fast path for :func:`decode_payload`."""
    return json_text.parse_flat_object(as_column(payload), PAYLOAD_SCHEMA)


@reusable
def decode_payload(payload: Column | str, skimmed: Column | str) -> Column:
    """Decode a payload into a reading struct, or null unless it is exactly one JSON object.

    The struct has the six reading columns plus ``clock_is_string`` and ``mistyped``. If a numeric
    field holds anything other than a number or null, it becomes null and ``mistyped`` is true.
    """
    tagged = json_text.parse_tagged_fields(
        as_column(payload), ["timestamp", *_NUMERIC_FIELDS]
    )
    return F.coalesce(
        _reading_from_flat_fields(as_column(skimmed)),
        bind(tagged, _reading_from_tagged_fields),
    )


@reusable
def salvage_payload(payload: Column | str) -> Column:
    """Recover an array of readings from a malformed payload, with null for each unrecoverable item.

    Accepts enveloped payloads, arrays, concatenated objects and quoted numbers. Keys are matched
    case-insensitively (ASCII only), and the last match is used. Values are never inferred.
    """

    def parse_reading(members: Column) -> Column:
        def get_last_value(key: str) -> Column:
            matches = F.filter(
                members, lambda member: member["key"].rlike(rf"(?i)^\|{key}\z")
            )
            return F.try_element_at(matches, F.lit(-1))["value"].alias(key)

        return F.when(
            members.isNotNull(),
            bind(
                F.struct(*map(get_last_value, ("timestamp", *_NUMERIC_FIELDS))),
                cast_fields,
            ),
        )

    def cast_fields(fields: Column) -> Column:
        numbers = {
            key: F.coalesce(
                json_text.number_value(fields[key]),
                json_text.quoted_number_value(fields[key]),
            )
            for key in _NUMERIC_FIELDS
        }
        type_mismatches = (
            numbers[key].isNull() & ~json_text.is_null(fields[key])
            for key in _NUMERIC_FIELDS
        )
        timestamp = json_text.text_value(fields["timestamp"]).alias("timestamp_text")
        columns = (
            numbers[key].alias(column) for key, column in _NUMERIC_FIELDS.items()
        )
        return F.when(~reduce(or_, type_mismatches), F.struct(timestamp, *columns))

    payload = as_column(payload)
    unwrapped = json_text.string_value(
        json_text.parse_tagged_fields(payload, ["Data"])["Data"]
    )
    return F.transform(
        json_text.parse_tagged_items(F.coalesce(unwrapped, payload)), parse_reading
    )


@reusable
def encode_payload() -> Column:
    """Serialise the six reading columns as a single line of JSON.

    Numbers are formatted manually because ``to_json`` would quote NaN and Infinity.
    """
    timestamp_json = F.btrim(F.to_json(F.array("timestamp_text")), F.lit("[]"))
    parts = [F.lit('{"timestamp": '), timestamp_json]
    for key, column in _NUMERIC_FIELDS.items():
        parts += [
            F.lit(f', "{key}": '),
            F.coalesce(F.col(column).cast("string"), F.lit("null")),
        ]
    return F.concat(*parts, F.lit("}"))


@reusable
def decode_envelope(line: Column | str) -> Column:
    """Decode a log line into a struct of ``payload`` and ``partition_key``.

    Returns null unless the line is exactly one JSON object. The ``payload`` field is null unless
    ``Data`` is a string.
    """

    def from_typed(fields: Column) -> Column:
        envelope = F.struct(
            fields["Data"].cast("string").alias("payload"),
            fields["PartitionKey"].alias("partition_key"),
        )
        return F.when(F.schema_of_variant(fields["Data"]) == "STRING", envelope)

    def from_tagged(fields: Column) -> Column:
        envelope = F.struct(
            json_text.string_value(fields["Data"]).alias("payload"),
            json_text.text_value(fields["PartitionKey"]).alias("partition_key"),
        )
        return F.when(fields.isNotNull(), envelope)

    line = as_column(line)
    return F.coalesce(
        bind(
            json_text.parse_single_object(line, "Data variant, PartitionKey string"),
            from_typed,
        ),
        bind(
            json_text.parse_tagged_fields(line, ["Data", "PartitionKey"]), from_tagged
        ),
    )
