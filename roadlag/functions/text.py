"""Geometry formatting and strict parsers for string values."""

import uuid

_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_LOCAL_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
_JSON_SENTINEL = uuid.uuid4().hex


def format_point(point: str) -> str:
    """Format a point as `lon,lat` with exactly six decimal places."""
    return f"concat(CAST({point}.lon AS decimal(18,6)), ',', CAST({point}.lat AS decimal(18,6)))"


def format_line(line: str) -> str:
    """Format a line as `lon,lat;lon,lat` with exactly six decimal places."""
    return f"array_join(transform({line}, vertex -> {format_point('vertex')}), ';')"


def format_lines(lines: str) -> str:
    """Format an array of lines as a `|`-delimited string."""
    return f"array_join(transform({lines}, part -> {format_line('part')}), '|')"


def parse_as(text: str, data_type: str) -> str:
    """Parse a string as a Spark SQL type; null if it is invalid for that type.

    Spark's own casts also accept `NaN`, `1f`, `1e999`, bare dates and zone offsets, which are invalid in source data.
    """
    if data_type == "string":
        return text
    value = f"try_cast({text} AS {data_type})"
    if data_type == "double":
        value = f"if(abs({value}) < double('inf'), {value}, NULL)"
    pattern = {
        "double": _NUMBER_PATTERN,
        "timestamp_ntz": _LOCAL_TIMESTAMP_PATTERN,
    }.get(data_type)
    return f"if({text} RLIKE r'{pattern}', {value}, NULL)" if pattern else value


def is_valid_json(text: str) -> str:
    """Check whether a string of any size is exactly one well-formed JSON value.

    Spark's parser stops after the first value and keeps partial results on error. The input is therefore wrapped
    in an array with a random sentinel appended, which is the second element only if the input is one complete value.
    """
    parsed_array = f"""from_json(concat('[', {text}, ',"{_JSON_SENTINEL}"]'), 'array<string>', map({_STRICT_JSON_OPTIONS}))"""
    return f"(get({parsed_array}, 1) <=> '{_JSON_SENTINEL}')"


def extract_json_array(text: str, key: str) -> str:
    """Extract the array under `key` as strings; null unless `text` is one well-formed JSON object with such an array.

    A single parse both validates the input, using the same sentinel as `is_valid_json`, and extracts the elements.
    """
    wrapper_key = f"{key}_{_JSON_SENTINEL}"
    sentinel_key = f"seal_{_JSON_SENTINEL}"
    wrapped = (
        f"""concat('{{"{wrapper_key}":[', {text}, ',{{"{sentinel_key}":true}}]}}')"""
    )
    schema = f"{wrapper_key} array<struct<{key}:array<string>,{sentinel_key}:boolean>>, unread string"
    options = f"map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'unread')"
    items = f"if(parsed.unread IS NULL AND get(parsed.{wrapper_key}, 1).{sentinel_key}, get(parsed.{wrapper_key}, 0).{key}, NULL)"
    return f"transform(array(from_json({wrapped}, '{schema}', {options})), parsed -> {items})[0]"
