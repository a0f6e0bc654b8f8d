"""Current-state dimensions, dimension history and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by

from playmart import scratch
from playmart.functions.clock import HOUR_MS, utc_date, weekday_text
from playmart.operators.abbreviations import with_dictionary_encoding
from playmart.operators.joins import lookup, lookup_distinct
from playmart.operators.ordered import (
    running_sum,
    with_next,
    with_preceding,
    with_previous,
)
from playmart.operators.ranking import latest_per_key
from playmart.plans.star import EVENT_ID, IS_PLAY, LONG_TEXT_COLUMNS, Star
from playmart.schema import ARTISTS, SONGPLAYS, SONGS, USERS, Table, fields
from playmart.warehouse import Warehouse
from playmart.warehouse.intake import filter_valid_rows

CURRENT_USERS = Table(
    "current_users", USERS.fields + fields(last_ts="bigint"), primary_key="user_id"
)
CURRENT_SONGS = Table("current_songs", SONGS.fields, primary_key="song_id")
WIDE_SONGPLAYS = Table(
    "wide_songplays",
    SONGPLAYS.value_fields
    + fields(
        gender="string",
        artist_name="string",
        title="string",
        release_year="int",
        duration="double",
        hour="int",
        weekday="string",
    ),
    clock="start_time",
)


def users_latest(events: DataFrame) -> DataFrame:
    """Return each user as of their latest play by event time, breaking ties by load order."""
    return _latest_user_versions(events, [EVENT_ID])


def _latest_user_versions(events: DataFrame, tiebreak_cols: list[str]) -> DataFrame:
    plays = events.filter(f"{IS_PLAY} AND user_id IS NOT NULL")
    versions = plays.selectExpr(*USERS.columns, "ts AS last_ts", *tiebreak_cols)
    return latest_per_key(versions, ["user_id"], ["last_ts", *tiebreak_cols]).drop(
        *tiebreak_cols
    )


def songs_latest(
    catalog: DataFrame, order_cols: tuple[str, ...] = ("staging_song_id",)
) -> DataFrame:
    """Return the latest record for each song id, including any null values."""
    return latest_per_key(
        catalog.select(*SONGS.columns, *order_cols), ["song_id"], order_cols
    ).drop(*order_cols)


def artists_latest(catalog: DataFrame) -> DataFrame:
    """Return the latest non-empty name, location and coordinates, and the version count, per artist id."""
    versions = (
        filter_valid_rows(catalog, ARTISTS)
        .groupBy(
            "artist_id",
            *[col(f"artist_{name}").alias(name) for name in ARTISTS.columns[1:]],
        )
        .agg(F.max("staging_song_id").alias("loaded"))
    )
    has_coords = "latitude IS NOT NULL AND longitude IS NOT NULL"
    filters = {
        "name": "name <> ''",
        "location": "location <> ''",
        "latitude": has_coords,
        "longitude": has_coords,
    }
    return versions.groupBy("artist_id").agg(
        *[
            expr(f"max_by({name}, loaded) FILTER (WHERE {condition}) AS {name}")
            for name, condition in filters.items()
        ],
        count("*").alias("variants"),
    )


@scratch.tidy
def user_level_history(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each user's subscription level, with validity intervals."""
    observations = _level_observations(events)
    hour = expr(f"ts DIV {HOUR_MS}")
    window_args = {"keys": ["user_id"], "order": ["ts"]}
    lagged = with_previous(observations, ["level"], slice_by=hour, **window_args)
    changes = scratch.materialize(
        lagged.filter("NOT level <=> previous.level").drop("previous")
    )
    numbered = with_preceding(
        changes, {"earlier": running_sum(lit(1))}, slices=[hour], **window_args
    )
    return with_next(numbered, ["ts"], slice_by=hour, **window_args).selectExpr(
        "user_id",
        "int(earlier + 1) AS version",
        "level",
        "ts AS valid_from",
        "next.ts AS valid_to",
        "next IS NULL AS is_current",
    )


def _level_observations(events: DataFrame) -> DataFrame:
    """Reduce events to enough (user_id, ts, level) rows to detect every level change, unique by user and ts.

    A user almost always has a single level per day, so the day's first event is sufficient. Only
    days with multiple levels are processed at event granularity.
    """
    user_day = ["user_id", "day"]
    level_events = events.select(
        "user_id", "ts", "level", EVENT_ID, utc_date("ts").alias("day")
    ).dropna()
    daily_levels = level_events.groupBy(*user_day, "level").agg(F.min("ts").alias("ts"))
    has_multiple_levels = count("*").over(Window.partitionBy(user_day)) > 1
    daily_levels = scratch.materialize(
        daily_levels.withColumn("mixed", has_multiple_levels)
    )
    mixed_day_levels = (
        lookup(
            level_events,
            daily_levels.filter("mixed").select(user_day),
            user_day,
            "left_semi",
            spread_by=[EVENT_ID],
        )
        .groupBy("user_id", "ts")
        .agg(max_by("level", EVENT_ID).alias("level"))
    )
    return mixed_day_levels.unionByName(
        daily_levels.filter("NOT mixed").select(mixed_day_levels.columns)
    )


def upsert_users(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert valid log records into `current_users`. Late-arriving events never overwrite newer data.

    Returns the merged table with each row's `action`: inserted, updated or kept.
    """
    source = _latest_user_versions(
        records.filter("ts IS NOT NULL"), ["path", "record_no"]
    )
    is_newer = "target.last_ts IS NULL OR source.last_ts > target.last_ts"
    return _upsert(warehouse, CURRENT_USERS, source, is_newer)


def upsert_songs(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert valid, archived song records into `current_songs`, keeping the latest by arrival time.

    Returns the merged table with each row's `action`: inserted, updated or kept.
    """
    source = songs_latest(
        filter_valid_rows(records, SONGS), ("arrived_at", "path", "record_no")
    )
    return _upsert(warehouse, CURRENT_SONGS, source, "source <> target")


def _upsert(
    warehouse: Warehouse, table: Table, source: DataFrame, update_condition: str
) -> DataFrame:
    """Upsert by primary key and replace the whole table. `update_condition` can reference `source` and `target`."""
    warehouse.create(table)
    key = table.primary_key
    value_struct = f"struct({', '.join(name for name in table.columns if name != key)})"
    joined = (
        warehouse.read(table)
        .selectExpr(key, f"{value_struct} AS target")
        .join(source.selectExpr(key, f"{value_struct} AS source"), key, "full")
    )
    action = f"""CASE WHEN target IS NULL THEN 'inserted'
                      WHEN source IS NOT NULL AND ({update_condition}) THEN 'updated'
                      ELSE 'kept' END"""
    resolved = joined.selectExpr(
        key, f"{action} AS action", "IF(action = 'kept', target, source) AS row"
    )
    merged = scratch.materialize(resolved.select(key, "row.*", "action"))
    warehouse.replace(table, merged)
    return merged


def wide_songplays(star: Star) -> DataFrame:
    """Denormalize the facts with user, song, artist and time attributes, without join fan-out."""
    join_keys = ["song_id", "artist_id"]
    songs = songs_latest(star.catalog).selectExpr(
        "song_id", "title", "year AS release_year", "duration"
    )
    artists = artists_latest(star.catalog).selectExpr(
        "artist_id", "name AS artist_name"
    )
    genders = scratch.materialize(users_latest(star.events).select("user_id", "gender"))

    # Pre-join songs and artists so the facts need only one join for both dimensions.
    song_artists = star.catalog.select(join_keys).distinct()
    for key, dimension in zip(join_keys, (songs, artists)):
        song_artists = lookup(
            song_artists,
            dimension,
            [key],
            spread_by=join_keys,
            skewed_like=star.catalog,
        )

    def join_dimensions(matches: DataFrame) -> DataFrame:
        salt_cols = ["start_time", "session_id"]
        with_gender = lookup(
            matches,
            genders,
            ["user_id"],
            "left",
            spread_by=salt_cols,
            skewed_like=stored_matches,
        )
        return lookup_distinct(
            with_gender,
            song_artists,
            join_keys,
            "left",
            spread_by=salt_cols,
            skewed_like=stored_matches,
        )

    song_artists, stored_matches = (
        scratch.materialize(song_artists),
        star.stored_matches(),
    )
    wide = with_dictionary_encoding(stored_matches, LONG_TEXT_COLUMNS, join_dimensions)
    with_time = wide.withColumns(
        {"hour": F.hour("start_time"), "weekday": weekday_text("start_time")}
    )
    return with_time.select(*WIDE_SONGPLAYS.columns)
