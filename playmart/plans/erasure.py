"""Erase the PII of users inactive beyond the retention period, while preserving play counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, regexp_extract, regexp_replace, when

from playmart import scratch
from playmart.functions.clock import DAY_MS
from playmart.operators.joins import lookup, union_all
from playmart.plans import progress
from playmart.schema import (
    LOAD_ERRORS,
    REJECTED_ROWS,
    SONGPLAYS,
    STAGING_EVENTS,
    USERS,
    Table,
)
from playmart.session import run_concurrently
from playmart.warehouse import Warehouse, layout

PII_COLUMNS = (
    "user_id",
    "first_name",
    "last_name",
    "gender",
    "location",
    "registration",
    "user_agent",
)
ERASED_TABLES = (USERS, SONGPLAYS, REJECTED_ROWS, LOAD_ERRORS, STAGING_EVENTS)

_JSON_COLUMNS = {REJECTED_ROWS: "row_json", LOAD_ERRORS: "raw_text"}

# Quarantined JSON may be truncated or have keys in any case, so use regexes instead of parsing it.
_USER_ID_PATTERN = r'(?i)"user_?id"\s*:\s*"?\s*([+-]?\d+)'
_PII_FIELD_PATTERN = rf'(?i)("(?:{"|".join(PII_COLUMNS).replace("_", "_?")})"\s*:\s*)(?:"(?:[^"\\\n]++|\\.?)*+"?|[^,}}\n]*)'


def erase_inactive(warehouse: Warehouse, retention_days: int) -> DataFrame:
    """Erase the PII of users whose last event is more than `retention_days` before the latest event overall.

    Deletes their `users` rows and nulls only the `PII_COLUMNS` in their events, facts and quarantined
    rows. Returns each erased `user_id` with its `last_ts` and its pre-erasure `event_rows`,
    `fact_rows` and `user_rows`. Events are rewritten last, so rerunning completes an interrupted
    erasure. The old files remain until `warehouse.sweep(*ERASED_TABLES)` is called.
    """
    warehouse.create(*ERASED_TABLES)
    events = warehouse.read(STAGING_EVENTS)
    cutoff = (events.agg(F.max("ts")).first()[0] or 0) - retention_days * DAY_MS
    inactive = scratch.materialize(
        count_rows_per_listener(warehouse).filter(f"last_ts < {cutoff}")
    )
    if inactive.isEmpty():
        return inactive
    listeners = inactive.selectExpr("user_id AS listener", "true AS erased")

    def redact_table(table: Table) -> None:
        layout.rewrite_table(
            warehouse, table, partial(_redact_pii, table, listeners), listeners
        )

    run_concurrently(
        warehouse.spark, [partial(redact_table, table) for table in ERASED_TABLES[:-1]]
    )
    staged = warehouse.read(STAGING_EVENTS, notes=True)
    progress.rewrite_staging(
        warehouse, STAGING_EVENTS, _redact_pii(STAGING_EVENTS, listeners, staged)
    )
    return inactive


def count_rows_per_listener(warehouse: Warehouse) -> DataFrame:
    """Return `last_ts`, `event_rows`, `fact_rows` and `user_rows` for each stored `user_id`."""
    tables_by_metric = {
        "event_rows": STAGING_EVENTS,
        "fact_rows": SONGPLAYS,
        "user_rows": USERS,
    }
    rows = union_all(
        warehouse.read(table).selectExpr(
            "user_id",
            f"'{name}' AS kind",
            "ts" if "ts" in table.columns else "NULL AS ts",
        )
        for name, table in tables_by_metric.items()
    )
    counts = [count_if(col("kind") == name).alias(name) for name in tables_by_metric]
    return (
        rows.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.max("ts").alias("last_ts"), *counts)
    )


def _redact_pii(table: Table, listeners: DataFrame, stored: DataFrame) -> DataFrame:
    json_col = _JSON_COLUMNS.get(table)
    should_erase = col("erased").isNotNull()
    user_id = (
        regexp_extract(json_col, _USER_ID_PATTERN, 1).try_cast("bigint")
        if json_col
        else col("user_id")
    )
    keyed = stored.withColumn("listener", user_id)
    flagged = lookup(
        keyed, listeners, ["listener"], "left", spread_by=[json_col or table.columns[0]]
    )
    if table == USERS:
        return flagged.filter(~should_erase)
    if json_col:
        return flagged.withColumn(
            json_col,
            when(
                should_erase, regexp_replace(json_col, _PII_FIELD_PATTERN, "$1null")
            ).otherwise(col(json_col)),
        )
    return flagged.withColumns(
        {
            name: when(~should_erase, col(name))
            for name in PII_COLUMNS
            if name in table.columns
        }
    )
