"""Table definitions: columns, byte widths, constraints and storage layout. Schemas are never inferred."""

from __future__ import annotations

from dataclasses import dataclass

ID_BYTES = 20
MAX_TEXT_BYTES = 65535


@dataclass(frozen=True)
class Field:
    """A column definition. `width` is the maximum string length in UTF-8 bytes; `required` means NOT NULL."""

    name: str
    type: str
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout.

    `identity` is a surrogate key generated on write. `primary_key` is declared and audited, but
    not enforced. Files are sorted by `sort_key` and bucketed by `distribution_key`.
    If `clock` names a timestamp column, the table is partitioned by the date parts in `periods` and
    can be read by day. A `sharded` table is hash-partitioned on its primary key. `notes` are optional
    row-level metadata columns, such as lineage.
    """

    name: str
    fields: tuple[Field, ...]
    identity: str | None = None
    primary_key: str | None = None
    sort_key: str | None = None
    distribution_key: str | None = None
    clock: str | None = None
    periods: tuple[str, ...] = ("year", "month")
    sharded: bool = False
    notes: tuple[Field, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_columns(self) -> list[str]:
        return [field.name for field in self.fields + self.notes]

    @property
    def partition_columns(self) -> list[str]:
        return [
            *(self.periods if self.clock else ()),
            *(["shard"] if self.sharded else ()),
        ]

    @property
    def value_fields(self) -> tuple[Field, ...]:
        """All fields except the surrogate key."""
        return tuple(field for field in self.fields if field.name != self.identity)

    @property
    def value_columns(self) -> list[str]:
        return [field.name for field in self.value_fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)


def fields(**column_types: str) -> tuple[Field, ...]:
    """Build unconstrained fields from column names and types."""
    return tuple(Field(name, type_name) for name, type_name in column_types.items())


# A staged row's source file and record number, and the ID of any repair that corrected it.
_LINEAGE_FIELDS = fields(path="string", record_no="int", repair_id="bigint")

STAGING_EVENTS = Table(
    "staging_events",
    (
        Field("staging_event_id", "bigint"),
        Field("artist", "string", 200),
        Field("auth", "string", 10),
        Field("first_name", "string", 100),
        Field("gender", "string", 1),
        Field("iteminsession", "int"),
        Field("last_name", "string", 100),
        Field("length", "double"),
        Field("level", "string", 4),
        Field("location", "string", 200),
        Field("method", "string", 5),
        Field("page", "string", 20),
        Field("registration", "double"),
        Field("session_id", "bigint"),
        Field("song", "string", 200),
        Field("status", "int"),
        Field("ts", "bigint"),
        Field("user_agent", "string", MAX_TEXT_BYTES),
        Field("user_id", "bigint"),
    ),
    identity="staging_event_id",
    primary_key="staging_event_id",
    notes=_LINEAGE_FIELDS,
)

STAGING_SONGS = Table(
    "staging_songs",
    (
        Field("staging_song_id", "bigint"),
        Field("num_songs", "int"),
        Field("artist_id", "string", 30),
        Field("artist_latitude", "double"),
        Field("artist_longitude", "double"),
        Field("artist_location", "string", 200),
        Field("artist_name", "string", 200),
        Field("song_id", "string", 30),
        Field("title", "string", 200),
        Field("duration", "double"),
        Field("year", "int"),
    ),
    identity="staging_song_id",
    primary_key="staging_song_id",
    notes=_LINEAGE_FIELDS,
)

SONGPLAYS = Table(
    "songplays",
    (
        Field("songplay_id", "bigint"),
        Field("start_time", "timestamp_ntz", required=True),
        Field("user_id", "bigint"),
        Field("level", "string", 4),
        Field("song_id", "string", ID_BYTES, required=True),
        Field("artist_id", "string", ID_BYTES, required=True),
        Field("session_id", "bigint", required=True),
        Field("location", "string", 200),
        Field("user_agent", "string", MAX_TEXT_BYTES),
    ),
    identity="songplay_id",
    sort_key="start_time",
    distribution_key="artist_id",
    clock="start_time",
)

USERS = Table(
    "users",
    (
        Field("user_id", "bigint", required=True),
        Field("first_name", "string", 100),
        Field("last_name", "string", 100),
        Field("gender", "string", 1),
        Field("level", "string", 4),
    ),
    primary_key="user_id",
)

SONGS = Table(
    "songs",
    (
        Field("song_id", "string", ID_BYTES, required=True),
        Field("title", "string", 200),
        Field("artist_id", "string", ID_BYTES, required=True),
        Field("year", "int"),
        Field("duration", "double"),
    ),
    primary_key="song_id",
    sort_key="year",
)

ARTISTS = Table(
    "artists",
    (
        Field("artist_id", "string", ID_BYTES, required=True),
        Field("name", "string", 200),
        Field("location", "string", 200),
        Field("latitude", "double"),
        Field("longitude", "double"),
    ),
    sort_key="artist_id",
    distribution_key="artist_id",
)

TIME = Table(
    "time",
    (
        Field("start_time", "timestamp_ntz", required=True),
        Field("hour", "int"),
        Field("day", "int"),
        Field("week", "int"),
        Field("month", "string", 8),
        Field("year", "int"),
        Field("weekday", "string", 10),
    ),
    sort_key="start_time",
    clock="start_time",
    periods=(),
)

# Listed in load order.
STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
CORE_TABLES = STAGING_TABLES + STAR_TABLES

# Source records that failed to load. An entry is closed once its repaired record has been loaded.
LOAD_ERRORS = Table(
    "load_errors",
    fields(
        source="string",
        path="string",
        record_no="int",
        reason="string",
        column_name="string",
        raw_text="string",
    ),
    notes=fields(repair_id="bigint", closed="boolean"),
)

# Transformed rows that violate a constraint of their target table.
REJECTED_ROWS = Table(
    "rejected_rows",
    fields(
        table_name="string", reason="string", column_name="string", row_json="string"
    ),
)

QUARANTINE_TABLES = (LOAD_ERRORS, REJECTED_ROWS)
