"""Streaming jobs that maintain the fact table and the listener dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from playmart import scratch
from playmart.operators.joins import find_missing_rows
from playmart.plans.play_index import build_load_filter
from playmart.plans.refresh import CATALOG_LOADS, append_missing_rows
from playmart.plans.star import (
    CATALOG_ENTRY_COLUMNS,
    EVENT_ID,
    IS_PLAY,
    PLAY_COLUMNS,
    catalog_entries,
    match_plays,
    select_plays,
    songplay_rows,
)
from playmart.schema import (
    LOAD_ERRORS,
    REJECTED_ROWS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
    Table,
    fields,
)
from playmart.sources.files import extract_archived_records
from playmart.sources.records import parse_events, parse_songs
from playmart.streaming.job import EventJob, StreamJob
from playmart.warehouse import Warehouse, intake, layout
from playmart.warehouse.drafts import build_slice_sql
from playmart.warehouse.pruning import in_load

_ARRIVAL_FIELDS = fields(arrived_at="timestamp_ntz")

ARRIVED_PLAYS = Table(
    "arrived_plays",
    tuple(field for field in STAGING_EVENTS.fields if field.name in PLAY_COLUMNS)
    + _ARRIVAL_FIELDS,
)
ARRIVED_SONGS = Table("arrived_songs", STAGING_SONGS.value_fields + _ARRIVAL_FIELDS)
READY_SONGPLAYS = Table(
    "ready_songplays",
    SONGPLAYS.value_fields + fields(ready_at="timestamp_ntz"),
    clock="start_time",
)

LISTENERS = Table(
    "listeners",
    USERS.fields + fields(first_ts="bigint", last_ts="bigint"),
    primary_key="user_id",
    sharded=True,
)


class SongplayStream(EventJob):
    """Joins streamed plays to a stored song catalog and appends the deduplicated facts to `songplays`."""

    name = "songplays"
    tables = (SONGPLAYS, REJECTED_ROWS)
    columns = (EVENT_ID, "page", *PLAY_COLUMNS)
    caches_batches = False

    def __init__(self, warehouse: Warehouse, catalog: DataFrame):
        super().__init__(warehouse)
        self.catalog = catalog

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return select_plays(stream_df)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        facts_with_duplicates_df = songplay_rows(
            batch_df, self.catalog, merge=lambda df: df
        )
        append_missing_rows(
            self.warehouse, {SONGPLAYS: facts_with_duplicates_df}, load_id
        )

    def result(self) -> DataFrame:
        return self.warehouse.read(SONGPLAYS)


class PlaySongJoinStream(StreamJob):
    """Joins plays to songs with no time bound, emitting a fact row as soon as both have arrived.

    The input stream is `both_feeds`, in arrival order. All plays are retained, since a later song can
    produce another fact for an already matched play, but only loads with plays of a new song are read.
    `ready_at` is the earliest time at which both sides of the join were available.
    """

    name = "plays_awaiting_songs"
    tables = (ARRIVED_PLAYS, ARRIVED_SONGS, READY_SONGPLAYS, LOAD_ERRORS, REJECTED_ROWS)

    def __init__(self, warehouse: Warehouse, catalog: DataFrame, field_map: list[str]):
        super().__init__(warehouse)
        self.catalog = catalog
        self.field_map = field_map

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        events_df = parse_events(
            extract_archived_records(batch_df.filter("is_log")), self.field_map
        )
        records_by_table = {
            ARRIVED_PLAYS: events_df.filter(f"reason IS NOT NULL OR {IS_PLAY}"),
            ARRIVED_SONGS: parse_songs(
                extract_archived_records(batch_df.filter("NOT is_log"))
            ),
        }
        loaded = intake.append_validated_rows(self.warehouse, records_by_table, load_id)
        previous_songs_df = _get_first_song_arrivals(
            self.warehouse.read(ARRIVED_SONGS, ~in_load(load_id))
        )
        known_df = catalog_entries(self.catalog).unionByName(
            previous_songs_df, allowMissingColumns=True
        )
        with scratch.temporary_folder(self.warehouse.spark) as folder:
            new_df = find_missing_rows(
                _get_first_song_arrivals(loaded[ARRIVED_SONGS]),
                known_df,
                CATALOG_ENTRY_COLUMNS,
            )
            new_df = scratch.materialize(new_df, folder)
            batch_matches_df = match_plays(
                loaded[ARRIVED_PLAYS], known_df.union(new_df)
            )
            backfill_filter = build_load_filter(
                self.warehouse, ARRIVED_PLAYS, new_df
            ) & ~in_load(load_id)
            backfill_matches_df = match_plays(
                self.warehouse.read(ARRIVED_PLAYS, backfill_filter), new_df
            )
            ready_at = expr("min(greatest(arrived_at, known_at)) AS ready_at")
            facts_df = (
                batch_matches_df.union(backfill_matches_df)
                .groupBy(*SONGPLAYS.value_columns)
                .agg(ready_at)
            )
            append_missing_rows(
                self.warehouse,
                {READY_SONGPLAYS: facts_df},
                load_id,
                ignoring=("ready_at",),
            )
        if len(self.warehouse.writes(ARRIVED_SONGS)) > CATALOG_LOADS:
            layout.compact(self.warehouse, ARRIVED_SONGS)
            self.warehouse.sweep(ARRIVED_SONGS)

    def result(self) -> DataFrame:
        return self.warehouse.read(READY_SONGPLAYS)


def _get_first_song_arrivals(songs_df: DataFrame) -> DataFrame:
    entries_df = songs_df.withColumnsRenamed({"artist_name": "artist", "title": "song"})
    return entries_df.groupBy(*CATALOG_ENTRY_COLUMNS).agg(
        F.min("arrived_at").alias("known_at")
    )


class UserStream(EventJob):
    """Maintains one row per listener: name and level from the latest play, and first and last play times.

    Spark's state store holds one entry per listener and emits those that a batch updates. Each
    batch upserts them into the `listeners` table, overwriting only the affected shards.
    """

    name = "users"
    tables = (LISTENERS,)
    columns = (EVENT_ID, "page", "ts", *USERS.columns)
    caches_batches = False

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest_play = F.max(
            struct(col("ts").alias("last_ts"), EVENT_ID, *USERS.columns[1:])
        )
        return (
            stream_df.filter(f"{IS_PLAY} AND user_id IS NOT NULL")
            .groupBy("user_id")
            .agg(latest_play.alias("latest"), F.min("ts").alias("first_ts"))
            .select("user_id", "latest.*", "first_ts")
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        with scratch.temporary_folder(self.warehouse.spark) as folder:
            updates_df = scratch.materialize(batch_df.select(LISTENERS.columns), folder)
            shards = (
                updates_df.selectExpr(build_slice_sql("user_id", self.warehouse.slices))
                .distinct()
                .collect()
            )
            existing_df = self.warehouse.read(
                LISTENERS, col("shard").isin([shard for (shard,) in shards])
            )
            self.warehouse.replace(
                LISTENERS,
                existing_df.join(updates_df, "user_id", "left_anti").union(updates_df),
            )

    def result(self) -> DataFrame:
        return self.warehouse.read(LISTENERS)
