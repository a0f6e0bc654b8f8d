"""Positional mapping from the JSON keys of a log record to staging columns."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playmart import filesystem
from playmart.schema import STAGING_EVENTS

_TOP_LEVEL_KEY = re.compile(r"""\$(?:\['([^']*)'\]|\["([^"]*)"\]|\.([^.\[]+))""")


def read_field_map(spark: SparkSession, location: str) -> list[str]:
    """Read the JSON keys of the event columns, in column order.

    A location ending in `.json` is read as a JSONPaths file: `{"jsonpaths": ["$['artist']", ...]}`.
    Any other location is read as a Parquet table with `field_no` and `json_path` columns.
    """
    path = filesystem.escape_glob(location)
    if location.endswith(".json"):
        jsonpaths_df = spark.read.json(
            path, "jsonpaths array<string>", multiLine=True, mode="FAILFAST"
        )
        entries_df = jsonpaths_df.selectExpr("posexplode(jsonpaths)")
    else:
        entries_df = spark.read.schema("field_no bigint, json_path string").parquet(
            path
        )
    # Fetching one extra entry is enough to detect a map with too many entries.
    sorted_entries = sorted(entries_df.take(len(STAGING_EVENTS.value_columns) + 1))
    return json_keys([json_path for _, json_path in sorted_entries])


def json_keys(json_paths: Sequence[str]) -> list[str]:
    """Extract the top-level key from each event column's JSONPath: `$['key']`, `$["key"]` or `$.key`."""
    expected_count = len(STAGING_EVENTS.value_columns)
    if len(json_paths) != expected_count:
        raise ValueError(
            f"the field map must have {expected_count} entries, one for each event column"
        )
    keys = []
    for json_path in json_paths:
        match = _TOP_LEVEL_KEY.fullmatch(json_path.strip())
        if not match:
            raise ValueError(f"not the path of a top-level key: {json_path!r}")
        keys.append(match[match.lastindex])
    return keys
