"""Strict JSON object parsing built on ``from_json``.

On its own, ``from_json`` ignores trailing content after the first value and cannot distinguish the
string ``"12"`` from the number ``12`` in objects without a fixed schema. :func:`parse_single_object`
rejects trailing content, and :func:`parse_flat_object` is a fast path for the common, flat case.

To preserve types, text is *tagged* before parsing: the string ``"abc"`` is rewritten as ``"|abc"`` and
any other scalar, such as ``12.50``, as ``"12.50|"``. A tagged value keeps its type and its notation.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from embergrid.functions.binding import bind

_END_MARKER = "__embergrid_frame"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_SCALAR = f"{_NUMBER}|-?Infinity|NaN|true|false|null"
# Matches punctuation (group 1), then a string (2) or another scalar (3). Tagging stops at the first
# unrecognised token, so invalid JSON stays invalid.
_NEXT_TOKEN = rf'\G([^"\w-]*+)(?:"({_STRING_BODY})"|(?>({_SCALAR}))(?!\s*+:))'
# For untagging: group 1 is a scalar to unquote; groups 2 and 3 form a string that stays quoted.
_TAGGED_TOKEN = rf'"([^"|]++)\|"|(")\|({_STRING_BODY}")'
# An object boundary is a closing brace outside a string, followed by optional whitespace and an opening brace.
_WHITESPACE = r"[ \t\r\n]*+"
_UP_TO_OBJECT_BOUNDARY = (
    rf'\G((?:"{_STRING_BODY}"|[^"}}]++|\}}(?!{_WHITESPACE}\{{))*+\}})'
)


def _parse_single_value(text: Column, data_type: str) -> Column:
    """Parse exactly one value, wrapping it in an array with an end marker to detect trailing content."""
    wrapped = F.concat(
        F.lit(f'{{"{_END_MARKER}":['), text, F.lit(f',{{"{_END_MARKER}":"end"}}]}}')
    )
    parsed = F.from_json(
        wrapped,
        f"{_END_MARKER} array<{data_type}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_item(wrapper: Column) -> Column:
        items = wrapper[_END_MARKER]
        is_single_value = (F.size(items) == 2) & F.get(items, 1)[
            _END_MARKER
        ].isNotNull()
        return F.when(is_well_formed(wrapper) & is_single_value, F.get(items, 0))

    return bind(parsed, extract_single_item)


def parse_single_object(text: Column, schema: str) -> Column:
    """Parse text into a struct, or null unless it is exactly one standard JSON object matching ``schema``.

    Also returns null if the text may contain the end marker, literally or escaped. Use
    :func:`parse_tagged_fields` for such input, since tagged keys cannot collide with the marker.
    """
    is_marker_free = ~text.contains(_END_MARKER) & ~text.contains("\\u00")
    return _parse_single_value(
        F.when(is_marker_free, text), f"struct<{schema}, {_END_MARKER} string>"
    )


def parse_flat_object(text: Column, schema: str) -> Column:
    """Parse a flat JSON object into a struct that is valid only where :func:`is_well_formed` is true.

    The text must be one standard JSON object matching ``schema``. Its only closing brace must be
    the last character, which rules out trailing content.
    """
    brace_offset = F.octet_length(F.substring_index(text, "}", 1))
    is_flat = text.startswith("{") & (brace_offset == F.octet_length(text) - 1)
    return F.from_json(
        F.when(is_flat, text), f"{schema}, corrupt string", _STRICT_JSON_OPTIONS
    )


def is_well_formed(parsed: Column) -> Column:
    """Check whether :func:`parse_flat_object` parsed its input successfully."""
    return parsed.isNotNull() & parsed["corrupt"].isNull()


def _tag_tokens(text: Column) -> Column:
    return F.regexp_replace(text, _NEXT_TOKEN, '$1"$3|$2"')


def parse_tagged_fields(text: Column, names: Sequence[str]) -> Column:
    """Parse the named keys into a struct of tagged values, or null unless the text is exactly one object.

    Unquoted NaN and Infinity are allowed. For duplicate keys, the last value is used.
    """

    def build_schema(keys: Sequence[str]) -> str:
        return (
            "struct<"
            + ", ".join(f"`{key}` string" for key in (*keys, _END_MARKER))
            + ">"
        )

    return _parse_single_value(
        _tag_tokens(text), build_schema([f"|{name}" for name in names])
    ).cast(build_schema(names))


def parse_tagged_members(text: Column) -> Column:
    """Return the tagged top-level key-value pairs in order, or null unless the text is exactly one object."""
    return F.map_entries(_parse_single_value(_tag_tokens(text), "map<string, string>"))


def parse_tagged_items(text: Column) -> Column:
    """Parse a JSON array or concatenated objects into the tagged members of each item.

    Non-object items become null. Any other input returns null.
    """
    marker = f',"{_END_MARKER}"'

    def parse(tagged: Column) -> Column:
        # Insert a marker after each object to form an array of alternating objects and markers.
        delimited = F.regexp_replace(tagged, _UP_TO_OBJECT_BOUNDARY, f"$1{marker},")
        wrapped = F.concat(F.lit('{"items":['), delimited, F.lit(f"{marker}]}}"))
        parsed = F.from_json(
            wrapped, "items array<string>, corrupt string", _STRICT_JSON_OPTIONS
        )
        return bind(
            parsed,
            lambda wrapper: extract_items(
                wrapper, F.regexp_count(tagged, F.lit(_UP_TO_OBJECT_BOUNDARY)) + 1
            ),
        )

    def extract_items(wrapper: Column, expected_count: Column) -> Column:
        values, markers = (
            F.filter(wrapper["items"], _index_parity_filter(parity))
            for parity in (0, 1)
        )
        is_alternating = is_well_formed(wrapper) & (
            markers == F.array_repeat(F.lit(_END_MARKER), expected_count)
        )
        first = F.get(values, 0)
        array_items = F.when(
            (expected_count == 1) & first.startswith("["),
            F.from_json(first, "array<string>"),
        )
        all_objects = F.forall(values, lambda value: value.startswith("{"))
        return F.when(
            is_alternating & (F.size(values) == expected_count),
            array_items.when(all_objects, values),
        )

    def parse_members(item: Column) -> Column:
        return F.map_entries(
            F.from_json(F.when(item.startswith("{"), item), "map<string, string>")
        )

    return F.transform(bind(_tag_tokens(text), parse), parse_members)


def _index_parity_filter(parity: int) -> Callable[[Column, Column], Column]:
    return lambda _, index: index % 2 == parity


def deduplicate_keys(members: Column) -> Column:
    """Deduplicate object members by key, keeping the last occurrence."""

    def drop_overridden(entries: Column) -> Column:
        keys = entries["key"]
        deduplicated = F.filter(
            entries,
            lambda entry, i: F.array_position(F.reverse(keys), entry["key"])
            == F.size(keys) - i,
        )
        return F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), entries
        ).otherwise(deduplicated)

    return bind(members, drop_overridden)


def json_type(tagged: Column) -> Column:
    """Return the JSON type of a tagged value. Missing values are reported as ``null``."""
    first_char = F.substring(tagged, 1, 1)
    return (
        F.when(tagged.isNull() | (first_char == "n"), "null")
        .when(first_char == "|", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def is_null(tagged: Column) -> Column:
    """Check whether a tagged value is JSON null or missing."""
    return tagged.isNull() | (tagged == "null|")


def string_value(tagged: Column) -> Column:
    """Return the text of a tagged string or key, or null for any other type."""
    return F.when(tagged.startswith("|"), F.substr(tagged, F.lit(2)))


def number_value(tagged: Column) -> Column:
    """Return a tagged number as a double, or null for any other type."""
    return F.substring_index(tagged, "|", 1).try_cast("double")


def quoted_number_value(tagged: Column) -> Column:
    """Cast a tagged string to double if it is exactly one standard JSON number; otherwise return null."""
    return F.when(
        tagged.rlike(rf"^\|{_NUMBER}\z"), string_value(tagged).try_cast("double")
    )


def _untag_tokens(tagged_json: Column) -> Column:
    return F.regexp_replace(tagged_json, _TAGGED_TOKEN, "$1$2$3")


def _is_nested(tagged: Column) -> Column:
    return tagged.startswith("{") | tagged.startswith("[")


def text_value(tagged: Column) -> Column:
    """Untag a value, returning strings unquoted, nulls as null, and other types as JSON text."""
    return F.coalesce(
        string_value(tagged),
        F.when(_is_nested(tagged), _untag_tokens(tagged)),
        F.when(~is_null(tagged), F.substring_index(tagged, "|", 1)),
    )


def _quote_json_string(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _member_to_json(member: Column) -> Column:
    value = member["value"]
    return F.concat(
        _quote_json_string(member["key"]),
        F.lit(":"),
        F.when(_is_nested(value), value).otherwise(_quote_json_string(value)),
    )


def set_number_field(text: Column, key: str, value: Column) -> Column:
    """Set a plain ASCII ``key`` to a finite number in a JSON object that has at least one other key.

    Other fields are preserved. The text is parsed only if the key may already exist; otherwise
    the new member is inserted before the closing brace.
    """
    other_members = F.filter(
        parse_tagged_members(text), lambda member: member["key"] != f"|{key}"
    )
    rebuilt_prefix = F.concat(
        F.lit("{"),
        _untag_tokens(F.array_join(F.transform(other_members, _member_to_json), ",")),
    )
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    original_prefix = F.left(trimmed, F.length(trimmed) - 1)
    may_have_key = text.contains(key) | text.contains("\\u00")
    return F.concat(
        F.when(may_have_key, rebuilt_prefix).otherwise(original_prefix),
        F.lit(f', "{key}": '),
        value.cast("string"),
        F.lit("}"),
    )
