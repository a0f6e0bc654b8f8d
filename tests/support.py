"""Helpers for building small test inputs and comparing results. All names and IDs are synthetic."""

import gzip
import io
import json
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from playmart.config import EtlConfig
from playmart.schema import STAGING_EVENTS, STAGING_SONGS

_RENAMED_KEYS = {
    "first_name": "firstName",
    "iteminsession": "itemInSession",
    "last_name": "lastName",
    "session_id": "sessionId",
    "user_agent": "userAgent",
    "user_id": "userId",
}
FIELD_MAP = [_RENAMED_KEYS.get(name, name) for name in STAGING_EVENTS.value_columns]

_TWO_RECORDS = b'{"ts": 1}\n{"ts": 2}'
EDGE_CASE_FILES = {
    **dict.fromkeys(
        ["plain.json", "_late+%.json", "A/_/x.json", ".a/.b"], _TWO_RECORDS
    ),
    **dict.fromkeys(["packed.json.gz", "_packed.json.gz"], gzip.compress(_TWO_RECORDS)),
    "marked.json": b"\xef\xbb\xbf" + _TWO_RECORDS,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}
_ARCHIVE_SCHEMA = pa.schema(
    {"path": pa.string(), "arrived_at": pa.timestamp("us"), "body": pa.string()}
)
_REPAIRS_SCHEMA = pa.schema(
    dict.fromkeys(["repair_id", "record_no"], pa.int64())
    | dict.fromkeys(["source", "path", "corrected_text"], pa.string())
)


def millis(text):
    """Convert an ISO 8601 UTC timestamp to epoch milliseconds."""
    return round(datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp() * 1000)


def make_play_event(**changes):
    defaults = {
        "page": "NextSong",
        "artist": "Ann",
        "song": "Tune",
        "user_id": 1,
        "session_id": 1,
    }
    return {**defaults, "level": "free", "ts": millis("2020-11-01T10:00:00"), **changes}


def song(**changes):
    return {
        "artist_name": "Ann",
        "title": "Tune",
        "song_id": "S1",
        "artist_id": "A1",
        **changes,
    }


def log_line(event, **layout):
    """Serialize an event as a JSON log record."""
    return json.dumps(
        {_RENAMED_KEYS.get(name, name): value for name, value in event.items()},
        **layout,
    )


def _make_staging_table(table, rows):
    schema = pa.schema({field.name: _ARROW_TYPES[field.type] for field in table.fields})
    return pa.Table.from_pylist(
        [{table.identity: row_id, **row} for row_id, row in enumerate(rows)], schema
    )


def make_events_df(spark, *rows):
    return spark.createDataFrame(_make_staging_table(STAGING_EVENTS, rows))


def make_catalog_df(spark, *rows):
    return spark.createDataFrame(_make_staging_table(STAGING_SONGS, rows))


def make_archive_df(spark, *files):
    return spark.createDataFrame(pa.Table.from_pylist(list(files), _ARCHIVE_SCHEMA))


def write_dataset(folder, events=(), songs=(), log_files=(), song_files=(), repairs=()):
    """Write the input tables as Parquet files in `folder` and return its path."""
    field_map_rows = [
        {"field_no": field_no, "json_path": f"$['{key}']"}
        for field_no, key in enumerate(FIELD_MAP, 1)
    ]
    tables = {
        "staging_events": _make_staging_table(STAGING_EVENTS, events),
        "staging_songs": _make_staging_table(STAGING_SONGS, songs),
        "log_files": pa.Table.from_pylist(list(log_files), _ARCHIVE_SCHEMA),
        "song_files": pa.Table.from_pylist(list(song_files), _ARCHIVE_SCHEMA),
        "record_repairs": pa.Table.from_pylist(list(repairs), _REPAIRS_SCHEMA),
        "log_field_map": pa.Table.from_pylist(field_map_rows[::-1]),
    }
    for name, table in tables.items():
        pq.write_table(table, Path(folder) / f"{name}.parquet")
    return str(folder)


def write_files(root, contents_by_path):
    """Write each file to its relative path under `root` and return the root path."""
    root.mkdir(parents=True, exist_ok=True)
    for path, content in contents_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def write_delivery(root, log_lines, songs, warehouse=None):
    """Write one log file, one file per song and a field map, and return an EtlConfig that points to them."""
    write_files(
        root,
        {
            "map.json": json.dumps(
                {"jsonpaths": [f"$['{key}']" for key in FIELD_MAP]}, indent=2
            )
        },
    )
    return EtlConfig(
        write_files(root / "logs", {"2020/11/events.json": "\n".join(log_lines)}),
        write_files(
            root / "songs",
            {f"A/B/C/{i}.json": json.dumps(row) for i, row in enumerate(songs)},
        ),
        str(root / "map.json"),
        warehouse or str(root / "warehouse"),
    )


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the Parquet files in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def to_multiset(df, *columns):
    """Collect a DataFrame as a multiset of row tuples, optionally selecting only `columns`."""
    return arrow_to_multiset((df.select(*columns) if columns else df).toArrow())


def arrow_to_multiset(table):
    return Counter(zip(*[column.to_pylist() for column in table.columns]))


def values(df, column):
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def edit_distance(left, right):
    """Compute the Levenshtein distance in code points using standard dynamic programming."""
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


@contextmanager
def changed_settings(spark, changes):
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def local_path(location):
    return Path(urlparse(location).path)


def get_physical_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
