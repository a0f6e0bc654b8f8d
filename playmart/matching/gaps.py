"""Find unmatched and ambiguous records between the event log and the song catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from playmart import scratch
from playmart.operators.joins import lookup
from playmart.operators.repeats import with_fingerprint
from playmart.plans.star import (
    EVENT_ID,
    IS_PLAY,
    SONG_KEY,
    catalog_entries,
    distinct_events,
)


def count_plays_per_title(plays: DataFrame) -> DataFrame:
    """Count `plays` for each artist and title as logged."""
    return plays.groupBy(*SONG_KEY).agg(count("*").alias("plays"))


def find_plays_without_exact_match(
    events: DataFrame, catalog: DataFrame, *columns: str
) -> DataFrame:
    """Return the artist, title and `columns` of deduplicated plays with no exact catalog match."""
    catalog_keys = catalog_entries(catalog).select(*SONG_KEY).distinct()
    return _filter_distinct_plays(events, catalog_keys, "left_anti", columns)


def _filter_distinct_plays(
    events: DataFrame, titles: DataFrame, how: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Semi or anti join plays with `titles`, then deduplicate. Columns are pruned before the join."""
    plays = with_fingerprint(events.filter(IS_PLAY), [EVENT_ID, *SONG_KEY, *columns])
    return distinct_events(
        lookup(plays, titles, SONG_KEY, how, spread_by=[EVENT_ID]), *SONG_KEY, *columns
    )


def find_unplayed_songs(facts: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the song dimension rows that no fact row references."""
    return songs.join(facts.select("song_id").distinct(), "song_id", "left_anti")


def summarize_unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize plays dropped from the fact table by artist and title, with the reason and listener count."""
    unmatched_stats = (
        find_plays_without_exact_match(events, catalog, "user_id", "ts")
        .groupBy(*SONG_KEY)
        .agg(
            count("*").alias("plays"),
            count_distinct("user_id").alias("listeners"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    artists = catalog.selectExpr("artist_name AS artist", "true AS known").distinct()
    reason_sql = """CASE WHEN artist IS NULL OR song IS NULL THEN 'missing_name'
                     WHEN known THEN 'unknown_title'
                     ELSE 'unknown_artist' END AS reason"""
    joined = lookup(
        unmatched_stats, artists, ["artist"], "left", spread_by=["song"], costly=True
    )
    return joined.selectExpr(
        *SONG_KEY, reason_sql, "plays", "listeners", "first_ts", "last_ts"
    )


def find_ambiguous_titles(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find artist-title pairs with multiple song ids, and count the extra fact rows from join fan-out."""
    ambiguous = scratch.materialize(
        catalog.dropna(subset=["artist_name", "title", "song_id"])
        .groupBy("artist_name", "title")
        .agg(
            count_distinct("song_id").alias("songs"),
            F.min("song_id").alias("first_song_id"),
            F.min("duration").alias("min_duration"),
            F.max("duration").alias("max_duration"),
        )
        .filter("songs > 1")
    )
    titles = ambiguous.select("artist_name", "title").toDF(*SONG_KEY)
    play_counts = count_plays_per_title(
        _filter_distinct_plays(events, titles, "left_semi")
    )
    return (
        ambiguous.join(
            play_counts.toDF("artist_name", "title", "plays"),
            ["artist_name", "title"],
            "left",
        )
        .fillna(0, ["plays"])
        .withColumn("surplus_matches", expr("plays * (songs - 1)"))
    )
