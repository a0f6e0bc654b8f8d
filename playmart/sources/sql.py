"""Reference implementation of the load validation rules, as DuckDB common table expressions.

The tests compare the Spark results against this SQL. The library does not run it.
"""

from __future__ import annotations

from playmart.schema import STAGING_EVENTS, STAGING_SONGS, Table

_NUMBER_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
}
_JSON_OBJECT_EXPR = (
    "CASE WHEN json_valid(raw_text) AND raw_text[1] = '{' THEN raw_text END AS object"
)


def _validate_records_sql(
    relation: str, passthrough_columns: str, table: Table, keys: str
) -> str:
    """Build a query for the `passthrough_columns`, typed values and `fault` of each `object`; `keys` is a SQL list."""
    value_exprs, error_cases = [], []
    for field_no, field in enumerate(table.value_fields, 1):
        raw_expr = f"texts[{field_no}]"
        if field.type == "string":
            value_exprs.append(f"{raw_expr} AS {field.name}")
            is_nested = (
                f"json_type(object, '/' || keys[{field_no}]) IN ('OBJECT', 'ARRAY')"
            )
            error_cases.append(f"WHEN {is_nested} THEN ['bad_type', '{field.name}']")
            error_cases.append(
                f"WHEN strlen({raw_expr}) > {field.width} THEN ['too_wide', '{field.name}']"
            )
        else:
            cast_expr = f"TRY_CAST({raw_expr} AS {field.type})"
            is_valid = f"regexp_full_match({raw_expr}, '{_NUMBER_PATTERNS[field.type]}') AND isfinite({cast_expr})"
            value_exprs.append(f"{cast_expr} AS {field.name}")
            error_cases.append(
                f"WHEN {raw_expr} <> '' AND ({is_valid}) IS NOT TRUE THEN ['bad_type', '{field.name}']"
            )
    return f"""
    SELECT {passthrough_columns}, {", ".join(value_exprs)},
           CASE WHEN object IS NULL THEN ['malformed', NULL] {" ".join(error_cases)} END AS fault
    FROM (SELECT *, list_transform(keys, lambda k: json_extract_string(object, '/' || k)) AS texts
          FROM (SELECT *, {keys} AS keys FROM {relation}))"""


def _repairs(source: str, table: Table, keys: str) -> str:
    """Build the `<source>_repairs` CTE."""
    trimmed_sql = (
        rf"SELECT *, trim(corrected_text, e' \t\r\n') AS raw_text FROM record_repairs"
    )
    relation = f"(SELECT *, {_JSON_OBJECT_EXPR} FROM ({trimmed_sql}) WHERE source = '{source}')"
    return f"{source}_repairs AS ({_validate_records_sql(relation, 'repair_id, path, record_no', table, keys)})"


def _records(source: str, table: Table, keys: str) -> str:
    """Build the `<source>_cut`, `<source>_pieces`, `<source>_records` and `<source>_accepted` CTEs."""
    return rf"""
{source}_cut AS (
    SELECT path, arrived_at, list_filter(
        string_split(regexp_replace(body, '\n([ \t\r]*\{{)', chr(30) || '\1', 'g'), chr(30)),
        lambda piece: regexp_matches(piece, '[^ \t\r\n]')) AS pieces
    FROM {source}_files),
{source}_pieces AS (
    SELECT *, {_JSON_OBJECT_EXPR}
    FROM (SELECT path, arrived_at, generate_subscripts(pieces, 1)::INT AS record_no,
                 trim(unnest(pieces), e' \t\r\n') AS raw_text
          FROM {source}_cut)),
{source}_records AS ({_validate_records_sql(f"{source}_pieces", "path, arrived_at, record_no, raw_text", table, keys)}),
{source}_accepted AS (SELECT * EXCLUDE (raw_text, fault) FROM {source}_records WHERE fault IS NULL)"""


LOG_KEYS = "(SELECT list(json_path[4:-3] ORDER BY field_no) FROM log_field_map)"
SONG_KEYS = str(STAGING_SONGS.value_columns)

LOG_RECORDS = _records("log", STAGING_EVENTS, LOG_KEYS)
SONG_RECORDS = _records("song", STAGING_SONGS, SONG_KEYS)
LOG_REPAIRS = _repairs("log", STAGING_EVENTS, LOG_KEYS)
SONG_REPAIRS = _repairs("song", STAGING_SONGS, SONG_KEYS)
