"""Audience reports on listeners, listening times and subscription levels, built from the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, grouping_id, hour

from playmart.functions.clock import weekday_text
from playmart.functions.text import parse_user_agent
from playmart.operators.joins import lookup
from playmart.plans.star import IS_PAID


def plays_by_level(facts: DataFrame) -> DataFrame:
    """Count plays, listeners and sessions per subscription level, with each level's share of plays."""
    level_counts = (
        facts.groupBy("level", "user_id")
        .agg(
            count("*").alias("plays"),
            count_distinct("user_id", "session_id").alias("sessions"),
        )
        .groupBy("level")
        .agg(
            F.sum("plays").alias("plays"),
            count("user_id").alias("listeners"),
            F.sum("sessions").alias("sessions"),
        )
    )
    return level_counts.withColumn(
        "play_share", col("plays") / facts.selectExpr("count(*)").scalar()
    )


def plays_by_hour_weekday(facts: DataFrame) -> DataFrame:
    """Count plays and listeners by weekday and hour, deriving both from `start_time` to avoid a join."""
    return facts.groupBy(
        weekday_text("start_time").alias("weekday"), hour("start_time").alias("hour")
    ).agg(
        count("*").alias("plays"),
        expr(f"count_if({IS_PAID}) AS paid_plays"),
        count_distinct("user_id").alias("listeners"),
    )


def plays_by_device(facts: DataFrame) -> DataFrame:
    """Count plays and listeners by device type and operating system, parsed from the user agent."""
    return (
        facts.withColumns(parse_user_agent("user_agent"))
        .groupBy("device", "system")
        .agg(
            count("*").alias("plays"),
            expr(f"count_if({IS_PAID}) AS paid_plays"),
            count_distinct("user_id").alias("listeners"),
        )
    )


def audience_cube(
    facts: DataFrame, current_users: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count plays and listeners over a cube of level, gender and release decade.

    `rolled_up` is the grouping id, a bitmask of the aggregated dimensions: 4 for level, 2 for gender
    and 1 for decade.
    """
    decade_expr = expr("int(max(year) DIV 10 * 10) AS decade")
    song_decades = catalog.filter("year > 0").groupBy("song_id").agg(decade_expr)
    plays_per_listener = (
        lookup(
            facts,
            song_decades,
            ["song_id"],
            "left",
            spread_by=["start_time", "user_id"],
            costly=True,
        )
        .groupBy("user_id", "level", "decade")
        .count()
    )
    return (
        plays_per_listener.join(
            current_users.select("user_id", "gender"), "user_id", "left"
        )
        .cube("level", "gender", "decade")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("plays"),
            count_distinct("user_id").alias("listeners"),
        )
        .select("rolled_up", "level", "gender", "decade", "plays", "listeners")
    )


def listener_profiles(facts: DataFrame) -> DataFrame:
    """Summarize each listener's plays, distinct songs and artists, activity and most played artist."""
    plays = facts.filter("user_id IS NOT NULL")
    artist_stats = (
        plays.groupBy("user_id", "artist_id")
        .count()
        .groupBy("user_id")
        .agg(
            count("*").alias("artists"),
            expr("min_by(artist_id, struct(-count, artist_id)) AS top_artist_id"),
        )
    )
    play_stats = plays.groupBy("user_id").agg(
        count("*").alias("plays"),
        count_distinct("song_id").alias("songs"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
        expr(f"count_if({IS_PAID}) / count(*) AS paid_share"),
    )
    activity_stats = (
        plays.select(
            "user_id", "session_id", col("start_time").cast("date").alias("day")
        )
        .groupBy("user_id")
        .agg(
            count_distinct("session_id").alias("sessions"),
            count_distinct("day").alias("active_days"),
        )
    )
    return (
        play_stats.join(artist_stats, "user_id")
        .join(activity_stats, "user_id")
        .select(
            "user_id",
            "plays",
            "songs",
            "artists",
            "sessions",
            "active_days",
            "first_play",
            "last_play",
            "paid_share",
            "top_artist_id",
        )
    )
