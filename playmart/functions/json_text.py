"""Strict JSON parsing."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# The value that `stringify_values` substitutes for an object or array.
NESTED_PLACEHOLDER = "nested value 6f1c0e52"

_END_SENTINEL = "end of record 6f1c0e52"
_CORRUPT_RECORD_COLUMN = "corrupt"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_PREFIX = "s"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'


def extract_object_values(text: Column, keys: Sequence[str]) -> Column:
    """Extract the values of `keys` as a string array; null unless `text` is exactly one JSON object.

    Keys are case-sensitive. A missing key yields null, and a duplicate key yields its last value.
    """
    unique_keys = list(dict.fromkeys(keys))
    schema = StructType(
        [StructField(name, StringType()) for name in (*unique_keys, _END_SENTINEL)]
    )
    # Spark resolves struct fields case-insensitively, so access them by position.
    positional_schema = StructType(
        [StructField(f"key{i}", StringType()) for i in range(len(schema))]
    )

    def extract_values(parsed: Column) -> Column:
        fields = parsed.cast(positional_schema)
        return array(*[fields[f"key{unique_keys.index(key)}"] for key in keys])

    return get(transform(_parse_single_object(text, schema), extract_values), 0)


def stringify_values(text: Column, keys: Sequence[str]) -> Column:
    """Quote numeric values of `keys` to preserve their format; map objects and arrays to `NESTED_PLACEHOLDER`.

    Nested values are moved to another key rather than removed, so invalid JSON stays invalid.
    """
    name_pattern = f'"(?:{"|".join(map(re.escape, keys))})"'
    key_pattern = rf"({name_pattern}\s*+:\s*+)"
    number_pattern = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
    quoted = regexp_replace(text, key_pattern + number_pattern, '$1"$2"')
    rewritten = regexp_replace(
        quoted,
        key_pattern + r"(?=[\[{])",
        f'$1"{NESTED_PLACEHOLDER}", "{NESTED_PLACEHOLDER}": ',
    )
    # A lookbehind from the few colons preceding such values is faster than trying every key at every quote.
    return when(
        text.rlike(rf":(?=\s*+[-\d\[{{])(?<={name_pattern}\s?:|\s\s:)"), rewritten
    ).otherwise(text)


def parse_tagged_entries(text: Column) -> Column:
    """Parse exactly one JSON object into an array of top-level (key, value) entries for `extract_key_and_type`.

    Parsing drops the quotes that distinguish "1" from 1, so every string is first tagged with a prefix.
    Duplicate keys keep their last value.
    """
    tagged = regexp_replace(text, _STRING_TOKEN, f'"{_STRING_PREFIX}$1"')

    def deduplicate_entries(parsed: Column) -> Column:
        entries = reverse(map_entries(parsed))
        deduplicated = F.filter(
            entries,
            lambda entry, i: array_position(entries["key"], entry["key"]) == i + 1,
        )
        has_duplicate_keys = size(array_distinct(map_keys(parsed))) < size(parsed)
        return when(has_duplicate_keys, deduplicated).otherwise(map_entries(parsed))

    return get(
        transform(
            _parse_single_object(tagged, MapType(StringType(), StringType())),
            deduplicate_entries,
        ),
        0,
    )


def extract_key_and_type(key: str, value: str) -> dict[str, Column]:
    """Return the `json_key` and the value's original `json_type` for an entry from `parse_tagged_entries`."""
    first_char = substring(value, 1, 1)
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == _STRING_PREFIX, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return {"json_key": substr(key, lit(2)), "json_type": json_type}


def _parse_single_object(text: Column, schema: DataType) -> Column:
    """Return an array containing the parsed object, or an empty array if `text` is not exactly one object.

    `from_json` stops after the first value and ignores trailing content. To detect this, the text is
    wrapped in an array and followed by a sentinel, which is the second element only if the parse is valid.
    """
    wrapped = concat(lit('{"items":['), text, lit(f',{{"{_END_SENTINEL}":""}}]}}'))
    envelope_schema = (
        StructType()
        .add("items", ArrayType(schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )

    def is_valid(parsed: Column) -> Column:
        items = parsed["items"]
        return (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & get(items, 0).isNotNull()
            & get(items, 1)[_END_SENTINEL].isNotNull()
        )

    valid_envelopes = F.filter(
        array(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)), is_valid
    )
    return transform(valid_envelopes, lambda parsed: parsed["items"][0])
