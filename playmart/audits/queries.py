"""Audit queries. Audits of delivered files need a data folder; the others also accept a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.audits import constraints, deliveries, reconciliation, staging
from playmart.operators.joins import union_all
from playmart.plans.star import Source, Star
from playmart.schema import (
    ARTISTS,
    LOAD_ERRORS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.sources.dataset import Dataset
from playmart.sources.files import extract_archived_records
from playmart.sources.records import LOG_SOURCE, SONG_SOURCE, select_valid_records
from playmart.warehouse import Warehouse


def audit_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate values in the declared but unenforced primary keys."""
    star = Star.of(spark, source)
    tables = {
        STAGING_EVENTS: star.events,
        STAGING_SONGS: star.catalog,
        USERS: star.rows(USERS),
        SONGS: star.rows(SONGS),
    }
    return union_all(
        constraints.find_duplicate_keys(df, table) for table, df in tables.items()
    )


def audit_dimension_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Report which attributes cause duplicate keys in the user, song and artist dimensions."""
    star = Star.of(spark, source)
    return union_all(
        constraints.count_attribute_conflicts(star.rows(t), t)
        for t in (USERS, SONGS, ARTISTS)
    )


def audit_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that would violate each NOT NULL constraint in the star tables."""
    star = Star.of(spark, source)
    return union_all(
        constraints.count_not_null_violations(star.candidates(t), t)
        for t in STAR_TABLES
    )


def audit_text_widths(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values that would exceed each declared column width in the star tables."""
    star = Star.of(spark, source)
    return union_all(
        constraints.check_text_widths(star.candidates(t), t) for t in STAR_TABLES
    )


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every record that a load rejects, with its location and rejection reason."""
    dataset = Dataset(spark, data_dir)
    errors = union_all(
        records.filter("reason IS NOT NULL").select(*LOAD_ERRORS.columns)
        for records in (dataset.log_records, dataset.song_records)
    )
    return Warehouse.in_scratch(spark, LOAD_ERRORS).append(
        LOAD_ERRORS, errors, "report"
    )


def audit_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the delivered files and flag the keys mapped to columns."""
    dataset = Dataset(spark, data_dir)
    logs = deliveries.profile_json_keys(
        extract_archived_records(dataset.log_files), LOG_SOURCE, dataset.field_map
    )
    song_keys = STAGING_SONGS.value_columns
    return logs.union(
        deliveries.profile_json_keys(
            extract_archived_records(dataset.song_files), SONG_SOURCE, song_keys
        )
    )


def audit_log_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay of log records, which indicates the lookback window of a refresh."""
    dataset = Dataset(spark, data_dir)
    return deliveries.compute_log_lateness(
        dataset.log_files, select_valid_records(dataset.log_records)
    )


def audit_repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered log files and records that a plain load would duplicate in staging."""
    dataset = Dataset(spark, data_dir)
    return deliveries.repeated_deliveries(
        dataset.log_files, select_valid_records(dataset.log_records), dataset.events
    )


def audit_star_joins(spark: SparkSession, source: Source) -> DataFrame:
    """Count the fact rows that an inner join with each dimension would drop or fan out."""
    star = Star.of(spark, source)
    facts = star.facts("user_id", "song_id", "artist_id", "start_time")
    return union_all(
        reconciliation.compute_join_coverage(facts, star.rows(table), table)
        for table in (USERS, SONGS, ARTISTS, TIME)
    )


def reconcile_daily_plays(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile daily fact row counts with logged plays."""
    return reconciliation.reconcile_daily_counts(Star.of(spark, source))


def audit_session_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find sessions with missing or refired events."""
    return staging.find_session_gaps(Star.of(spark, source).events)


def profile_staging_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Profile nulls, empty strings, cardinality and skew for every staging column."""
    star = Star.of(spark, source)
    events_profile = staging.profile_columns(star.events, STAGING_EVENTS)
    return events_profile.union(staging.profile_columns(star.catalog, STAGING_SONGS))
