"""Recover plays that fail the exact catalog match because of spelling differences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, min_by

from playmart import scratch
from playmart.functions.text import normalize_text
from playmart.matching.gaps import find_plays_without_exact_match, count_plays_per_title
from playmart.operators.edit_distance import fuzzy_join
from playmart.operators.ranking import top_per_key
from playmart.operators.sizing import repartition_if_small
from playmart.plans.star import SONG_KEY

_CATALOG_KEY = ("artist_name", "title")


def _count_unmatched_plays_per_title(
    events: DataFrame, catalog: DataFrame
) -> DataFrame:
    valid_events = events.filter("artist IS NOT NULL AND song IS NOT NULL")
    return count_plays_per_title(find_plays_without_exact_match(valid_events, catalog))


def match_normalized(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return unmatched artist-title pairs that match after normalizing case, whitespace and Unicode form."""
    join_keys = ["plain_artist", "plain_title"]

    def with_normalized_keys(df: DataFrame, columns: tuple[str, str]) -> DataFrame:
        return df.withColumns(
            {key: normalize_text(column) for key, column in zip(join_keys, columns)}
        )

    songs = catalog.select(*_CATALOG_KEY, "song_id", "staging_song_id").dropna()
    candidates = (
        with_normalized_keys(
            repartition_if_small(songs, "staging_song_id"), _CATALOG_KEY
        )
        .groupBy(*join_keys)
        .agg(
            F.min("song_id").alias("song_id"),
            count_distinct("song_id").alias("candidate_songs"),
        )
    )
    matched = with_normalized_keys(
        _count_unmatched_plays_per_title(events, catalog), SONG_KEY
    ).join(candidates, join_keys)
    return matched.select(*SONG_KEY, "song_id", "candidate_songs", "plays")


def match_fuzzy(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find the closest song within two edits of each unmatched artist and title; ties go to the earliest loaded."""
    songs = (
        catalog.dropna(subset=[*_CATALOG_KEY, "song_id"])
        .withColumnRenamed("staging_song_id", "loaded")
        .groupBy(*_CATALOG_KEY)
        .agg(
            F.min("loaded").alias("loaded"),
            min_by("song_id", "loaded").alias("song_id"),
        )
    )
    unmatched = scratch.materialize(_count_unmatched_plays_per_title(events, catalog))
    candidates = fuzzy_join(unmatched, songs, SONG_KEY, _CATALOG_KEY)
    best_matches = top_per_key(candidates, SONG_KEY, ["distance", "loaded"], 1)
    return best_matches.select(*SONG_KEY, "song_id", *_CATALOG_KEY, "distance", "plays")
