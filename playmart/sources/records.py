"""Parse raw JSON records into typed staging rows with validation results.

A record is rejected as `malformed` if it is not a single JSON object, as `bad_type` if a value is invalid
for its column's type, and as `too_wide` if a string exceeds its column's byte limit. Nothing is truncated.
String columns accept numbers and booleans verbatim, but not objects or arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from playmart.functions.json_text import (
    NESTED_PLACEHOLDER,
    extract_object_values,
    stringify_values,
)
from playmart.schema import STAGING_EVENTS, STAGING_SONGS, Field, Table

LOG_SOURCE = "log"
SONG_SOURCE = "song"
SOURCES = {STAGING_EVENTS: LOG_SOURCE, STAGING_SONGS: SONG_SOURCE}

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_events(records_df: DataFrame, field_map: Sequence[str]) -> DataFrame:
    """Parse log records, mapping the keys in `field_map` to event columns by position."""
    return _parse(records_df, STAGING_EVENTS, field_map, LOG_SOURCE)


def parse_songs(records_df: DataFrame) -> DataFrame:
    """Parse song records, mapping JSON keys to columns by name."""
    return _parse(records_df, STAGING_SONGS, STAGING_SONGS.value_columns, SONG_SOURCE)


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that passed validation, without the rejection metadata columns."""
    return parsed_df.filter("reason IS NULL").drop(
        "source", "reason", "column_name", "raw_text"
    )


def _parse(
    records_df: DataFrame, table: Table, keys: Sequence[str], source: str
) -> DataFrame:
    """Add the table's columns, `source`, `reason` and `column_name`. Only rejected records retain `raw_text`."""
    string_keys = [
        key for key, field in zip(keys, table.value_fields) if field.type == "string"
    ]
    # The generator blocks predicate pushdown, so each record is parsed once regardless of downstream filters.
    values = explode(
        array(
            extract_object_values(stringify_values(col("raw_text"), string_keys), keys)
        )
    )
    raw_exprs = {
        field: f"_values[{index}]" for index, field in enumerate(table.value_fields)
    }
    checks_sql = ", ".join(
        f"IF({_invalid_value_sql(field, expr)}, '{field.name}', NULL)"
        for field, expr in raw_exprs.items()
    )
    all_columns = ", ".join(f"'{field.name}'" for field in raw_exprs)
    typed_df = records_df.withColumn("_values", values).selectExpr(
        "*",
        *[
            f"{_cast_sql(field, expr)} AS {field.name}"
            for field, expr in raw_exprs.items()
        ],
    )
    # With CASE instead of array_compact, Spark's codegen fuses all these checks into one method that is too
    # large for the JVM to JIT-compile, and they run several times slower.
    validated_df = typed_df.selectExpr(
        "* EXCEPT (_values)",
        f"get(array_compact(array({checks_sql})), 0) AS column_name",
        "_values IS NULL AS _malformed",
        f"get(array({all_columns}), int(array_position(_values, '{NESTED_PLACEHOLDER}')) - 1) AS _nested",
    )
    string_columns = ", ".join(
        f"'{field.name}'" for field in raw_exprs if field.type == "string"
    )
    return validated_df.selectExpr(
        "* EXCEPT (_malformed, _nested, raw_text)",
        f"""CASE WHEN _malformed THEN 'malformed'
                 WHEN column_name IN ({string_columns}) AND NOT column_name <=> _nested THEN 'too_wide'
                 WHEN column_name IS NOT NULL THEN 'bad_type' END AS reason""",
        f"'{source}' AS source",
        r"IF(_malformed OR column_name IS NOT NULL, btrim(raw_text, ' \t\r\n'), NULL) AS raw_text",
    )


def _cast_sql(field: Field, raw_expr: str) -> str:
    """Build a SQL cast to the field's type. Numeric casts yield null for empty, non-numeric or out-of-range input."""
    if field.type == "string":
        return raw_expr
    if field.type == "double":
        cast_expr = f"try_cast({raw_expr} AS DOUBLE)"
        return f"IF({raw_expr} RLIKE r'{_DECIMAL_PATTERN}' AND abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
    return f"IF({raw_expr} RLIKE r'{_INTEGER_PATTERN}', try_cast({raw_expr} AS {field.type}), NULL)"


def _invalid_value_sql(field: Field, raw_expr: str) -> str:
    if field.type == "string":
        return f"octet_length({raw_expr}) > {field.width} OR {raw_expr} = '{NESTED_PLACEHOLDER}'"
    return f"{field.name} IS NULL AND {raw_expr} <> ''"
