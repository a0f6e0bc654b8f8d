"""Top song and artist reports: overall, by location and over time.

Facts are aggregated before joining dimensions, so duplicate dimension keys cannot inflate the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    count_distinct,
    date_add,
    desc,
    expr,
    lag,
    row_number,
    struct,
)

from playmart import scratch
from playmart.functions.clock import month_start, week_start
from playmart.operators.joins import lookup
from playmart.operators.ranking import top_per_key
from playmart.plans.star import IS_PAID


def top_songs(facts: DataFrame, songs: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most played songs with their titles and distinct listener counts."""
    order_by = [desc("plays"), "song_id"]
    ranked_songs = (
        facts.groupBy("song_id")
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
        .orderBy(*order_by)
        .limit(limit)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )
    with_titles = songs.select("song_id", "title").join(
        broadcast(ranked_songs), "song_id"
    )
    return (
        with_titles.groupBy(*ranked_songs.columns)
        .agg(F.min("title").alias("title"))
        .select("rank", "song_id", "title", "plays", "listeners")
    )


def top_artist_by_location(facts: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the most played artist for each listener location."""
    top_artists = (
        facts.filter("location IS NOT NULL")
        .groupBy("location", "artist_id")
        .count()
        .groupBy("location")
        .agg(
            expr("min_by(artist_id, struct(-count, artist_id)) AS artist_id"),
            F.max("count").alias("plays"),
            F.sum("count").alias("location_plays"),
        )
    )
    artist_names = artists.groupBy("artist_id").agg(F.min("name").alias("name"))
    with_names = lookup(
        top_artists,
        artist_names,
        ["artist_id"],
        "left",
        spread_by=["location"],
        costly=True,
    )
    return with_names.select("location", "artist_id", "name", "plays", "location_plays")


@scratch.tidy
def weekly_song_chart(facts: DataFrame, places: int = 20) -> DataFrame:
    """Return each week's top songs with their previous week's rank and cumulative weeks on the chart."""
    week = week_start("start_time").alias("week_start")
    weekly_plays = scratch.materialize(
        facts.groupBy(week, "song_id").agg(count("*").alias("plays"))
    )
    chart = top_per_key(
        weekly_plays, ["week_start"], [desc("plays"), "song_id"], places
    )
    join_keys = ["week_start", "song_id"]
    previous_week = weekly_plays.withColumn("week_start", date_add("week_start", 7))

    # Ranking a whole week would sort it in a single task. Instead, derive each chart entry's previous rank
    # by counting the songs at or above it. The chart has only a few rows per week, so it is safe to broadcast.
    previous_chart_plays = previous_week.join(broadcast(chart), join_keys, "left_semi")
    comparison_songs = previous_week.selectExpr(
        "week_start", "song_id AS rival", "plays AS rival_plays"
    )
    previous_ranks = (
        comparison_songs.join(broadcast(previous_chart_plays), "week_start")
        .filter("rival_plays > plays OR rival_plays = plays AND rival <= song_id")
        .groupBy(*join_keys)
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    weeks_on_chart = row_number().over(
        Window.partitionBy("song_id").orderBy("week_start")
    )
    return chart.join(previous_ranks, join_keys, "left").select(
        "week_start",
        "rank",
        "song_id",
        "plays",
        "previous_rank",
        weeks_on_chart.alias("weeks_on_chart"),
    )


def artist_monthly_listening(facts: DataFrame) -> DataFrame:
    """Return monthly plays, listeners, new listeners, play share and month-over-month change per artist."""
    group_keys = ["artist_id", "month_start"]
    facts_with_month = facts.withColumn("month_start", month_start("start_time"))
    song_counts = facts_with_month.groupBy(*group_keys).agg(
        count_distinct("song_id").alias("songs")
    )
    first_month = F.min("month_start").over(Window.partitionBy("artist_id", "user_id"))
    audience_metrics = (
        facts_with_month.groupBy(*group_keys, "user_id")
        .agg(count("*").alias("plays"), expr(f"count_if({IS_PAID}) AS paid_plays"))
        .withColumn("first_month", first_month)
        .groupBy(*group_keys)
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("paid_plays").alias("paid_plays"),
            count("user_id").alias("listeners"),
            expr(
                "count(user_id) FILTER (WHERE month_start = first_month) AS new_listeners"
            ),
        )
    )
    artist_months = scratch.materialize(audience_metrics.join(song_counts, group_keys))
    # Safe to broadcast: one row per calendar month.
    monthly_totals = broadcast(
        artist_months.groupBy("month_start").agg(F.sum("plays").alias("month_plays"))
    )
    artist_window = Window.partitionBy("artist_id").orderBy("month_start")
    previous_row = lag(struct("month_start", "plays")).over(artist_window)
    return (
        artist_months.join(monthly_totals, "month_start")
        .withColumn("last", previous_row)
        .selectExpr(
            *group_keys,
            "plays",
            "paid_plays",
            "songs",
            "listeners",
            "new_listeners",
            "plays / month_plays AS play_share",
            "plays - IF(add_months(last.month_start, 1) = month_start, last.plays, 0) AS play_change",
        )
    )
