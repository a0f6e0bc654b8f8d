"""Checks on delivered files: schema drift, late-arriving data and duplicate deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, inline, lit, struct

from playmart import scratch
from playmart.functions.clock import DAY_MS, epoch_millis
from playmart.functions.json_text import extract_key_and_type, parse_tagged_entries
from playmart.operators.joins import lookup, prefilter_by_keys
from playmart.operators.repeats import FINGERPRINT_COLUMNS, with_fingerprint
from playmart.schema import STAGING_EVENTS

_ARRIVAL_ORDER = ("arrived_at", "path")


def profile_json_keys(
    records: DataFrame, source: str, mapped_keys: Sequence[str]
) -> DataFrame:
    """Count well-formed records and their files by top-level key and JSON value type."""
    entries = records.select("path", inline(parse_tagged_entries(col("raw_text"))))
    keys = entries.withColumns(extract_key_and_type("key", "value"))
    return (
        keys.groupBy(lit(source).alias("source"), "json_key", "json_type")
        .agg(count("*").alias("records"), count_distinct("path").alias("files"))
        .withColumn("mapped", col("json_key").isin(list(mapped_keys)))
    )


def compute_log_lateness(archive: DataFrame, records: DataFrame) -> DataFrame:
    """Summarize the event-to-arrival delay of the archive's accepted records by arrival date."""
    arrival_date = col("arrived_at").cast("date").alias("arrival_date")
    files = archive.select(
        arrival_date, lit(True).alias("is_file"), lit(None).alias("delay")
    )
    delays = records.select(
        arrival_date, lit(False), epoch_millis("arrived_at") - col("ts")
    )
    week_ms = 7 * DAY_MS
    return (
        files.union(delays)
        .groupBy("arrival_date")
        .agg(
            expr("count_if(is_file) AS files"),
            expr("count_if(NOT is_file) AS records"),
            expr("count_if(NOT is_file AND delay IS NULL) AS no_ts"),
            expr(f"count_if(delay <= {DAY_MS}) AS within_day"),
            expr(f"count_if(delay > {DAY_MS} AND delay <= {week_ms}) AS within_week"),
            expr(f"count_if(delay > {week_ms}) AS later"),
            F.max("delay").alias("max_delay_ms"),
        )
    )


@scratch.tidy
def repeated_deliveries(
    archive: DataFrame, records: DataFrame, staged: DataFrame
) -> DataFrame:
    """Report duplicate content per archived log file, comparing files in order of arrival time and path.

    `copy_of` is the first file with an identical non-empty body. A file's accepted `records` are
    classified as `already_staged`, `delivered_before` in another file, or `new_events`. Only the
    `new_events` count is deduplicated.
    """
    files = scratch.materialize(
        archive.selectExpr(*_ARRIVAL_ORDER, "sha2(nullif(body, ''), 256) AS digest")
    )
    originals = files.groupBy("digest").agg(
        F.min(struct(*_ARRIVAL_ORDER))["path"].alias("original")
    )
    files_with_original = lookup(
        files, originals, ["digest"], "left", spread_by=["path"]
    )
    return (
        files_with_original.selectExpr(
            "path", "arrived_at", "nullif(original, path) AS copy_of"
        )
        .join(_count_duplicates_per_file(records, staged), "path", "left")
        .fillna(0)
    )


def _count_duplicates_per_file(records: DataFrame, staged: DataFrame) -> DataFrame:
    columns = STAGING_EVENTS.value_columns
    delivered = with_fingerprint(
        records.select(*_ARRIVAL_ORDER, *columns), _ARRIVAL_ORDER
    )
    delivered = scratch.materialize(
        delivered.groupBy(*_ARRIVAL_ORDER, *FINGERPRINT_COLUMNS).count()
    )
    staged_keys = prefilter_by_keys(
        with_fingerprint(staged.select(*columns), []), delivered, FINGERPRINT_COLUMNS
    )
    delivery_history = (
        delivered.select(*FINGERPRINT_COLUMNS, struct(*_ARRIVAL_ORDER).alias("arrival"))
        .unionByName(staged_keys, allowMissingColumns=True)
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            expr("bool_or(arrival IS NULL) AS staged"),
            expr("min(arrival).path AS first_path"),
        )
        .filter("first_path IS NOT NULL")
    )
    return (
        lookup(delivered, delivery_history, FINGERPRINT_COLUMNS, spread_by=["path"])
        .groupBy("path")
        .agg(
            F.sum("count").alias("records"),
            expr("sum(IF(staged, count, 0)) AS already_staged"),
            expr(
                "sum(IF(NOT staged AND first_path <> path, count, 0)) AS delivered_before"
            ),
            expr("count_if(NOT staged AND first_path = path) AS new_events"),
        )
    )
