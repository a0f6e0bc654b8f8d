"""Matching queries that run on a warehouse or on the staging tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.matching import duration, gaps, identity, recovery
from playmart.plans.star import Source, Star
from playmart.schema import SONGS


def unplayed_songs(spark: SparkSession, source: Source) -> DataFrame:
    """Find catalog songs that have never been played."""
    star = Star.of(spark, source)
    return gaps.find_unplayed_songs(star.matches(), star.rows(SONGS))


def unmatched_plays(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize played artists and titles missing from the catalog and therefore from the fact table."""
    star = Star.of(spark, source)
    return gaps.summarize_unmatched_plays(star.events, star.catalog)


def ambiguous_catalog_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Find artist-title pairs with multiple song ids, and count the plays each duplicates."""
    star = Star.of(spark, source)
    return gaps.find_ambiguous_titles(star.events, star.catalog)


def match_plays_by_duration(spark: SparkSession, source: Source) -> DataFrame:
    """Select exactly one song for each matched play, by closest duration."""
    star = Star.of(spark, source)
    return duration.match_by_duration(star.events, star.catalog)


def match_plays_normalized(spark: SparkSession, source: Source) -> DataFrame:
    """Match plays that differ from the catalog only in case, whitespace or Unicode form."""
    star = Star.of(spark, source)
    return recovery.match_normalized(star.events, star.catalog)


def match_plays_fuzzy(spark: SparkSession, source: Source) -> DataFrame:
    """Find the likely song for unmatched plays with a small typo in the artist or title."""
    star = Star.of(spark, source)
    return recovery.match_fuzzy(star.events, star.catalog)


def artist_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group artist ids that are transitively connected by shared names."""
    return identity.artist_identity_groups(Star.of(spark, source).catalog)
