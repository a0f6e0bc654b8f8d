"""Entry points that run each report against a warehouse or the staging tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.dimensions import user_level_history, users_latest
from playmart.plans.star import Source, Star
from playmart.reports import audience, charts, engagement, estimates, revenue
from playmart.schema import ARTISTS, SONGS
from playmart.warehouse import Warehouse


def top_songs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 100 most played songs with their titles and listener counts."""
    star = Star.of(spark, source)
    return charts.top_songs(star.facts("song_id", "user_id"), star.rows(SONGS))


def top_artist_by_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most played artist for each listener location."""
    star = Star.of(spark, source)
    return charts.top_artist_by_location(
        star.facts("location", "artist_id"), star.rows(ARTISTS)
    )


def weekly_song_chart(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weekly top 20 songs with their previous week's rank and cumulative weeks on the chart."""
    return charts.weekly_song_chart(
        Star.of(spark, source).facts("start_time", "song_id")
    )


def artist_monthly_listening(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly plays, listeners, play share and month-over-month change per artist."""
    facts = Star.of(spark, source).facts(
        "start_time", "user_id", "level", "song_id", "artist_id"
    )
    return charts.artist_monthly_listening(facts)


def plays_by_level(spark: SparkSession, source: Source) -> DataFrame:
    """Count plays, listeners and sessions by subscription level (free or paid)."""
    return audience.plays_by_level(
        Star.of(spark, source).facts("level", "user_id", "session_id")
    )


def plays_by_hour_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate plays by weekday and hour."""
    return audience.plays_by_hour_weekday(
        Star.of(spark, source).facts("start_time", "level", "user_id")
    )


def plays_by_device(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate plays by device type and operating system."""
    return audience.plays_by_device(
        Star.of(spark, source).facts("user_agent", "level", "user_id")
    )


def audience_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Count plays and listeners for every combination of level, gender and release decade."""
    star = Star.of(spark, source)
    facts = star.facts("start_time", "user_id", "level", "song_id")
    return audience.audience_cube(facts, users_latest(star.events), star.catalog)


def listener_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each listener's play count, distinct songs and artists, active days and top artist."""
    columns = ("start_time", "user_id", "level", "song_id", "artist_id", "session_id")
    return audience.listener_profiles(Star.of(spark, source).facts(*columns))


def active_listeners(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact daily, 7-day and 28-day active listener counts."""
    return engagement.active_listeners(Star.of(spark, source).events)


def retention_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Return weekly retention, with listeners grouped into cohorts by the week of their first play."""
    return engagement.retention_cohorts(Star.of(spark, source).events)


def upgrade_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the conversion funnel from a free play through the upgrade pages to a paid play."""
    return engagement.upgrade_funnel(Star.of(spark, source).events)


def subscription_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return weekly upgrades, downgrades and the running total of paid subscribers."""
    return revenue.subscription_changes(
        user_level_history(Star.of(spark, source).events)
    )


def artist_payouts(spark: SparkSession, source: Source) -> DataFrame:
    """Calculate monthly artist payouts under the pro-rata and user-centric models."""
    return revenue.artist_payouts(
        Star.of(spark, source).facts("start_time", "user_id", "level", "artist_id")
    )


def approx_artist_listeners(spark: SparkSession, source: Source) -> DataFrame:
    """Store a listener sketch per artist and month, then estimate monthly and overall distinct listeners."""
    table = estimates.LISTENER_SKETCHES
    sketches = estimates.listener_sketches(Star.of(spark, source).matches())
    stored_sketches = Warehouse.in_scratch(spark, table).append(
        table, sketches, "initial"
    )
    return estimates.estimate_artist_listeners(stored_sketches)


def approx_session_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate session duration percentiles for free, paid and all sessions."""
    return estimates.estimate_session_quantiles(Star.of(spark, source).events)


def approx_heavy_songs(spark: SparkSession, source: Source) -> DataFrame:
    """Find each month's heavy-hitter songs in the raw event log without counting the long tail."""
    return estimates.find_heavy_hitter_songs(Star.of(spark, source).events)
