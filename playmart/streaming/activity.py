"""Streaming jobs for hourly counts, trending songs and listening visits, updated as late events arrive."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    when,
)

from playmart.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MAX_EPOCH_MS,
    MINUTE_MS,
    millis_to_timestamp,
)
from playmart.operators.joins import find_missing_rows, prefilter_by_keys
from playmart.operators.ranking import top_per_key
from playmart.operators.repeats import FINGERPRINT_COLUMNS, with_fingerprint
from playmart.operators.sizing import get_shuffle_partitions
from playmart.plans.star import EVENT_ID, IS_ERROR, IS_PLAY, SONG_KEY
from playmart.schema import Table, fields
from playmart.streaming.job import EventJob
from playmart.warehouse import Warehouse
from playmart.warehouse.pruning import (
    expand_dates,
    build_date_filter,
    collect_distinct_dates,
    build_month_filter,
)

VISIT_GAP_MS = 30 * MINUTE_MS
CHART_STEP_HOURS = 6
CHART_SIZE = 10


def _dedup_state_table(name: str, **columns: str) -> Table:
    """Define a deduplication state table with the columns a job needs and a fingerprint of the rest."""
    common_fields = fields(
        ts="bigint",
        **dict.fromkeys(FINGERPRINT_COLUMNS, "bigint"),
        event_time="timestamp_ntz",
    )
    return Table(name, fields(**columns) + common_fields, clock="event_time")


HOURLY_EVENTS = _dedup_state_table(
    "hourly_events", level="string", page="string", status="int", user_id="bigint"
)
HOURLY_ACTIVITY = Table(
    "hourly_activity",
    fields(
        hour_start="timestamp_ntz",
        level="string",
        events="bigint",
        plays="bigint",
        errors="bigint",
        listeners="bigint",
    ),
    clock="hour_start",
)

TRENDING_PLAYS = _dedup_state_table("trending_plays", artist="string", song="string")
TRENDING_COUNTS = Table(
    "trending_counts",
    fields(step_start="timestamp_ntz", artist="string", song="string", plays="bigint"),
    clock="step_start",
)
TRENDING_SONGS = Table(
    "trending_songs",
    fields(
        window_start="timestamp_ntz",
        rank="int",
        artist="string",
        song="string",
        plays="bigint",
    ),
    clock="window_start",
)

VISIT_EVENTS = _dedup_state_table("visit_events", user_id="bigint", page="string")
_VISIT_FIELDS = fields(
    user_id="bigint",
    start_ts="bigint",
    end_ts="bigint",
    events="bigint",
    plays="bigint",
)
# Visit changelog: `sign` is 1 to insert a visit and -1 to retract a superseded one. Each change is stored
# under every day on which an event could be merged into its visit.
VISIT_CHANGES = Table(
    "visit_changes",
    _VISIT_FIELDS + fields(sign="int", day_start="timestamp_ntz"),
    clock="day_start",
    periods=("year", "month", "day"),
)


def _project_to_state_schema(events_df: DataFrame, state_table: Table) -> DataFrame:
    """Project events with a non-null timestamp onto the state table's schema."""
    state_columns = [name for name in state_table.columns if name in events_df.columns]
    fingerprinted_df = with_fingerprint(
        events_df.filter("ts IS NOT NULL").drop(EVENT_ID), state_columns
    )
    return fingerprinted_df.withColumn("event_time", millis_to_timestamp("ts"))


def _store_new_events(
    warehouse: Warehouse, state_table: Table, batch_df: DataFrame, load_id: str
) -> tuple[DataFrame, list[date]]:
    """Deduplicate the batch against the state table, append the new events and return them with the batch's dates."""
    dates = collect_distinct_dates(batch_df, state_table.clock)
    new_events_df = find_missing_rows(
        batch_df.distinct(),
        warehouse.read(state_table, build_date_filter(state_table, dates)),
        state_table.columns,
    )
    return warehouse.append(state_table, new_events_df, load_id), dates


def _replace_periods(
    warehouse: Warehouse,
    table: Table,
    periods_df: DataFrame,
    updates_df: DataFrame,
    dates: Iterable[date],
) -> None:
    """Overwrite the stored rows for `periods_df` with `updates_df`. Every period must start on one of `dates`."""
    existing_df = warehouse.read(
        table, build_month_filter((day.year, day.month) for day in dates)
    )
    warehouse.replace(
        table,
        existing_df.join(periods_df, table.clock, "left_anti").unionByName(updates_df),
    )


def _distinct_periods(df: DataFrame, period_start: Column) -> DataFrame:
    """Return the distinct periods in `df` with a broadcast hint. There are at most 24 per calendar day."""
    return broadcast(df.select(period_start).distinct())


class HourlyActivity(EventJob):
    """Counts distinct events, plays, errors and listeners for each hour and subscription level."""

    name = "hourly_activity"
    tables = (HOURLY_EVENTS, HOURLY_ACTIVITY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _project_to_state_schema(stream_df, HOURLY_EVENTS)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        new_events_df, dates = _store_new_events(
            self.warehouse, HOURLY_EVENTS, batch_df, load_id
        )
        hour_start = millis_to_timestamp(f"ts - pmod(ts, {HOUR_MS})").alias(
            "hour_start"
        )
        affected_hours_df = _distinct_periods(new_events_df, hour_start)
        hourly_counts_df = (
            self.warehouse.read(HOURLY_EVENTS, build_date_filter(HOURLY_EVENTS, dates))
            .select("*", hour_start)
            .join(affected_hours_df, "hour_start", "left_semi")
            .groupBy("hour_start", "level")
            .agg(
                count("*").alias("events"),
                expr(f"count_if({IS_PLAY}) AS plays"),
                expr(f"count_if({IS_ERROR}) AS errors"),
                count_distinct("user_id").alias("listeners"),
            )
        )
        _replace_periods(
            self.warehouse, HOURLY_ACTIVITY, affected_hours_df, hourly_counts_df, dates
        )

    def result(self) -> DataFrame:
        return self.warehouse.read(HOURLY_ACTIVITY)


class TrendingSongs(EventJob):
    """Maintains the top ten songs for each 24-hour window, sliding every six hours.

    Plays are pre-aggregated into six-hour buckets, and each window sums its four buckets.
    """

    name = "trending_songs"
    tables = (TRENDING_PLAYS, TRENDING_COUNTS, TRENDING_SONGS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        plays_df = stream_df.filter(
            f"{IS_PLAY} AND artist IS NOT NULL AND song IS NOT NULL"
        )
        return _project_to_state_schema(plays_df, TRENDING_PLAYS)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        new_events_df, dates = _store_new_events(
            self.warehouse, TRENDING_PLAYS, batch_df, load_id
        )
        step_start = millis_to_timestamp(
            f"ts - pmod(ts, {CHART_STEP_HOURS * HOUR_MS})"
        ).alias("step_start")
        counts_df = new_events_df.groupBy(step_start, *SONG_KEY).agg(
            count("*").alias("plays")
        )
        counts_df = self.warehouse.append(TRENDING_COUNTS, counts_df, load_id)

        start_exprs = [
            f"step_start - INTERVAL {hours} HOURS"
            for hours in range(0, 24, CHART_STEP_HOURS)
        ]
        window_start = expr(f"explode(array({', '.join(start_exprs)})) AS window_start")
        affected_windows_df = _distinct_periods(counts_df, window_start)
        expanded_dates = expand_dates(dates, 1)
        totals_df = (
            self.warehouse.read(
                TRENDING_COUNTS, build_date_filter(TRENDING_COUNTS, expanded_dates)
            )
            # Shuffle each bucket once rather than once per window. A hot key has only one row per bucket and load.
            .repartition(get_shuffle_partitions(self.warehouse.spark), *SONG_KEY)
            .select("*", window_start)
            .join(affected_windows_df, "window_start", "left_semi")
            .groupBy("window_start", *SONG_KEY)
            .agg(F.sum("plays").alias("plays"))
        )
        top_songs_df = top_per_key(
            totals_df, ["window_start"], [desc("plays"), *SONG_KEY], CHART_SIZE
        )
        _replace_periods(
            self.warehouse,
            TRENDING_SONGS,
            affected_windows_df,
            top_songs_df,
            expanded_dates,
        )

    def result(self) -> DataFrame:
        return self.warehouse.read(TRENDING_SONGS)


class ListeningVisits(EventJob):
    """Sessionizes each user's events into visits, which end after more than 30 minutes of inactivity.

    Each batch reads only the days its events fall on. It appends new and updated visits to the changelog
    and retracts the visits they supersede.
    """

    name = "listening_visits"
    tables = (VISIT_EVENTS, VISIT_CHANGES)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _project_to_state_schema(
            stream_df.filter("user_id IS NOT NULL"), VISIT_EVENTS
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        new_events_df, dates = _store_new_events(
            self.warehouse, VISIT_EVENTS, batch_df, load_id
        )
        if not dates:
            return
        # Events in the same 30-minute bucket always share a visit, so pre-aggregate to at most 48 rows per user-day.
        partial_visits_df = new_events_df.groupBy(
            "user_id", expr(f"ts DIV {VISIT_GAP_MS} AS slot")
        ).agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("events"),
            expr(f"count_if({IS_PLAY}) AS plays"),
        )
        changelog_df = self.warehouse.read(
            VISIT_CHANGES, build_date_filter(VISIT_CHANGES, dates)
        )
        user_days_df = new_events_df.select(
            "user_id", _day_start(f"ts DIV {DAY_MS}")
        ).distinct()
        matched_df = prefilter_by_keys(changelog_df, new_events_df, ["user_id"]).join(
            user_days_df, user_days_df.columns, "left_semi"
        )
        existing_visits_df = _current_visits(matched_df)

        merged_df = _merge_visits(
            existing_visits_df.unionByName(partial_visits_df.drop("slot"))
        )
        retractions_df = existing_visits_df.withColumn("sign", lit(-1))
        changes_df = _net_changes(
            merged_df.withColumn("sign", lit(1)).unionByName(retractions_df)
        )
        lower_bound = f"(start_ts - {VISIT_GAP_MS})"
        upper_bound = f"least(end_ts + {VISIT_GAP_MS}, {MAX_EPOCH_MS})"
        day_range = f"sequence({lower_bound} DIV {DAY_MS}, {upper_bound} DIV {DAY_MS})"
        daily_changes_df = changes_df.selectExpr(
            "*", f"explode({day_range}) AS day_no"
        ).select("*", _day_start("day_no"))
        self.warehouse.append(VISIT_CHANGES, daily_changes_df, load_id)

    def result(self) -> DataFrame:
        is_first_day = col("day_start") == _day_start(f"start_ts DIV {DAY_MS}")
        return _current_visits(self.warehouse.read(VISIT_CHANGES, is_first_day))


def _day_start(epoch_day_sql: str) -> Column:
    return millis_to_timestamp(f"({epoch_day_sql}) * {DAY_MS}").alias("day_start")


def _current_visits(changes_df: DataFrame) -> DataFrame:
    """Return unretracted visits. Each day holds the full changelog of its visits, so any set of days is consistent."""
    return _net_changes(changes_df).drop("sign")


def _net_changes(changes_df: DataFrame) -> DataFrame:
    """Sum `sign` per visit and drop visits whose insertions and retractions cancel out."""
    visit_columns = [field.name for field in _VISIT_FIELDS]
    return (
        changes_df.groupBy(*visit_columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
    )


def _merge_visits(intervals_df: DataFrame) -> DataFrame:
    """Merge each user's time intervals that overlap or are at most `VISIT_GAP_MS` apart."""
    user_window = Window.partitionBy("user_id").orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    visit_start = when(
        prev_max_end.isNull() | (col("start_ts") - prev_max_end > VISIT_GAP_MS),
        col("start_ts"),
    )
    return (
        intervals_df.withColumn("opening", visit_start)
        .withColumn("start_ts", F.max("opening").over(user_window))
        .groupBy("user_id", "start_ts")
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("events").alias("events"),
            F.sum("plays").alias("plays"),
        )
    )
