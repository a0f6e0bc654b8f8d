"""Transformations from staging to the star schema: the song-play fact table and four dimensions.

Each table is a deduplicated projection, so dimension keys are not unique when the source has several
versions of a listener, song or artist. `playmart.plans.dimensions` reduces them to one row per key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playmart import scratch
from playmart.functions.clock import calendar_fields, millis_to_timestamp
from playmart.operators.abbreviations import with_dictionary_encoding
from playmart.operators.joins import lookup, prefilter_by_keys
from playmart.operators.repeats import deduplicate, with_fingerprint
from playmart.operators.sifting import split_by_candidate_keys
from playmart.operators.sizing import fits_broadcast
from playmart.schema import (
    ARTISTS,
    CORE_TABLES,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    Table,
)
from playmart.sources.dataset import Dataset
from playmart.warehouse import Warehouse, layout
from playmart.warehouse.intake import filter_valid_rows, with_rejection_reason

# Report input: a data folder path or a populated warehouse.
Source = str | Warehouse

EVENT_ID = STAGING_EVENTS.identity
IS_PLAY = "page = 'NextSong'"
IS_ERROR = "status >= 400"
IS_PAID = "level = 'paid'"

# The event columns that form the join key between plays and catalog entries.
SONG_KEY = ("artist", "song")
CATALOG_ENTRY_COLUMNS = (*SONG_KEY, "song_id", "artist_id")
PLAY_COLUMNS = (
    *SONG_KEY,
    "ts",
    "user_id",
    "level",
    "session_id",
    "location",
    "user_agent",
)

# Marks a star table that already had rows when a full build was appended, so it may contain duplicates.
BUILT_OVER = "BUILT_OVER"

LONG_TEXT_COLUMNS = ("location", "user_agent")


def distinct_events(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events that differ only by id, returning `columns` and the smallest id."""
    return deduplicate(events, columns, EVENT_ID)


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """Return the distinct song and artist ids per artist name and title, aliased to match `SONG_KEY`."""
    entries = catalog.selectExpr(
        "artist_name AS artist", "title AS song", "song_id", "artist_id"
    )
    return entries.dropna(subset=SONG_KEY).distinct()


def select_plays(events: DataFrame) -> DataFrame:
    """Filter to play events and select the columns needed for facts, plus the event id if present."""
    return events.filter(IS_PLAY).select(
        *[c for c in events.columns if c in (EVENT_ID, *PLAY_COLUMNS)]
    )


def match_plays(plays: DataFrame, entries: DataFrame) -> DataFrame:
    """Join plays to catalog entries on exact artist and title, keeping duplicates.

    Replaces the join keys with the entry's ids and `ts` with `start_time`, and drops the event id.
    Other columns pass through.
    """
    return _join_plays_to_catalog(plays, entries, plays)


def match_historical_plays(
    plays: DataFrame, entries: DataFrame, folder: str
) -> DataFrame:
    """Apply `match_plays` to materialized entries that match few plays. Other plays are only scanned."""
    return match_plays(
        (
            plays
            if fits_broadcast(entries)
            else split_by_candidate_keys(plays, entries, SONG_KEY, folder)[0]
        ),
        entries,
    )


def _join_plays_to_catalog(
    plays: DataFrame, entries: DataFrame, play_keys: DataFrame
) -> DataFrame:
    """Join plays to catalog entries. `play_keys` has the plays' join keys and may be cheaper to read."""
    salt_columns = [EVENT_ID] if EVENT_ID in plays.columns else ["ts", "session_id"]
    matched = lookup(
        plays,
        prefilter_by_keys(entries, play_keys, SONG_KEY),
        SONG_KEY,
        spread_by=salt_columns,
        skewed_like=play_keys,
    )
    return matched.withColumn("start_time", millis_to_timestamp("ts")).drop(
        EVENT_ID, *SONG_KEY, "ts"
    )


def songplay_rows(
    plays: DataFrame,
    catalog: DataFrame,
    merge: Callable[[DataFrame], DataFrame] = lambda facts: facts.distinct(),
) -> DataFrame:
    """Build one fact per play and matching song. `merge` deduplicates identical plays in the same second."""

    def build_facts(encoded_plays: DataFrame) -> DataFrame:
        return merge(
            _join_plays_to_catalog(
                encoded_plays, catalog_entries(catalog), plays
            ).select(*SONGPLAYS.value_columns)
        )

    return with_dictionary_encoding(plays, LONG_TEXT_COLUMNS, build_facts)


def user_rows(events: DataFrame) -> DataFrame:
    """Return every distinct version of each listener found in play events."""
    return events.filter(IS_PLAY).select(*USERS.columns).distinct()


def song_rows(catalog: DataFrame) -> DataFrame:
    """Return every distinct version of each song, including unplayed songs."""
    return catalog.select(*SONGS.columns).distinct()


def artist_rows(catalog: DataFrame) -> DataFrame:
    """Return every distinct version of each artist."""
    attributes = [f"artist_{name} AS {name}" for name in ARTISTS.columns[1:]]
    return catalog.selectExpr("artist_id", *attributes).distinct()


def time_rows(events: DataFrame) -> DataFrame:
    """Return calendar fields for every second with an event, including non-play events."""
    seconds = events.select(millis_to_timestamp("ts").alias("start_time")).distinct()
    return seconds.withColumns(calendar_fields("start_time"))


@dataclass(frozen=True)
class Star:
    """The star schema over staged events and song records, computed on demand."""

    events: DataFrame
    catalog: DataFrame

    @staticmethod
    def of(spark: SparkSession, source: Source) -> Star:
        """Read the star schema from a warehouse, or derive it from a data folder's staging tables."""
        if isinstance(source, Warehouse):
            source.create(*CORE_TABLES)
            return StoredStar(
                source.read(STAGING_EVENTS), source.read(STAGING_SONGS), source
            )
        dataset = Dataset(spark, source)
        return Star(dataset.events, dataset.catalog)

    def candidates(self, table: Table) -> DataFrame:
        """Return the table's distinct rows before validation, without surrogate keys."""
        builders = {
            SONGPLAYS: lambda: songplay_rows(select_plays(self.events), self.catalog),
            USERS: lambda: user_rows(self.events),
            SONGS: lambda: song_rows(self.catalog),
            ARTISTS: lambda: artist_rows(self.catalog),
            TIME: lambda: time_rows(self.events),
        }
        return builders[table]()

    def checked(self, *tables: Table) -> dict[Table, DataFrame]:
        """Return each table's candidate rows with any rejection reasons, ready to be written."""
        return {
            table: with_rejection_reason(self.candidates(table), table)
            for table in tables
        }

    def rows(self, table: Table) -> DataFrame:
        """Return the rows that satisfy the table's constraints."""
        return filter_valid_rows(self.candidates(table), table)

    def matches(self) -> DataFrame:
        """Return the facts before deduplication, saving a shuffle when duplicates are acceptable."""
        return self._matches_of(select_plays(self.events))

    def stored_matches(self) -> DataFrame:
        """Return materialized `matches`, for callers that need all columns and multiple passes."""
        facts_with_duplicates = songplay_rows(
            select_plays(self.events), self.catalog, merge=lambda facts: facts
        )
        return scratch.materialize(
            filter_valid_rows(facts_with_duplicates, SONGPLAYS), dense=True
        )

    def facts(self, *columns: str) -> DataFrame:
        """Return one row per fact, with only the given columns.

        The other columns still take part in deduplication through a fingerprint. This keeps most of a
        fact's bytes, especially `location` and `user_agent`, out of the shuffles.
        """
        plays = select_plays(self.events)
        retained_columns = [
            name
            for name in plays.columns
            if name in columns or name not in LONG_TEXT_COLUMNS
        ]
        return deduplicate(
            self._matches_of(with_fingerprint(plays, retained_columns)), columns
        )

    def _matches_of(self, plays: DataFrame) -> DataFrame:
        return filter_valid_rows(
            match_plays(plays, catalog_entries(self.catalog)), SONGPLAYS
        )


@dataclass(frozen=True)
class StoredStar(Star):
    """A star schema read from a warehouse. Rows written by multiple full builds are deduplicated."""

    warehouse: Warehouse

    def rows(self, table: Table) -> DataFrame:
        return (
            self._stored(table).distinct()
            if self._has_repeats(table)
            else self._stored(table)
        )

    def matches(self) -> DataFrame:
        return self._stored(SONGPLAYS)

    def stored_matches(self) -> DataFrame:
        return self.matches()

    def facts(self, *columns: str) -> DataFrame:
        stored_facts = self._stored(SONGPLAYS)
        return (
            deduplicate(stored_facts, columns)
            if self._has_repeats(SONGPLAYS)
            else stored_facts.select(*columns)
        )

    def _stored(self, table: Table) -> DataFrame:
        return layout.hide_bucketing(self.warehouse.read(table), table).select(
            *table.value_columns
        )

    def _has_repeats(self, table: Table) -> bool:
        return self.warehouse.stamped(table, BUILT_OVER) > 0
