"""Exactly-once loading of corrected versions of quarantined records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, min_by, struct

from playmart import scratch
from playmart.operators.joins import union_all
from playmart.schema import (
    LOAD_ERRORS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    Table,
)
from playmart.sources.records import SOURCES, parse_events, parse_songs
from playmart.warehouse import Warehouse, intake

RECORD_KEY = ["source", "path", "record_no"]


def reload_repaired(
    warehouse: Warehouse, repairs: DataFrame, field_map: Sequence[str], load_id: str
) -> None:
    """Stage the first valid repair for each open `load_errors` entry and close that entry.

    `repairs` contains `repair_id`, the entry's `RECORD_KEY` and `corrected_text`, which is validated as
    a single record. An entry with only invalid repairs stays open and records the last attempt's id and
    rejection reason. Entries are closed based on the repair metadata of staged rows, so an interrupted
    run can be retried with any load id. The next refresh loads the staged rows into the star tables.
    """
    warehouse.create(*STAGING_TABLES, LOAD_ERRORS)
    errors = warehouse.read(LOAD_ERRORS, notes=True)
    unrepaired = errors.filter("closed IS NOT TRUE").join(
        read_repaired_rows(warehouse), RECORD_KEY, "left_anti"
    )
    records = repairs.selectExpr(*RECORD_KEY, "repair_id", "corrected_text AS raw_text")

    def select_records(table: Table) -> DataFrame:
        return records.filter(col("source") == SOURCES[table]).drop("source")

    parsed = {
        STAGING_EVENTS: parse_events(select_records(STAGING_EVENTS), field_map),
        STAGING_SONGS: parse_songs(select_records(STAGING_SONGS)),
    }
    with scratch.temporary_folder(warehouse.spark) as folder:
        selected_attempts = {
            table: scratch.materialize(
                _select_repair_attempts(attempts).join(
                    unrepaired, RECORD_KEY, "left_semi"
                ),
                folder,
            )
            for table, attempts in parsed.items()
        }
        intake.append_validated_rows(
            warehouse,
            {
                table: df.filter("reason IS NULL")
                for table, df in selected_attempts.items()
            },
            load_id,
        )

        failed_repairs = [
            df.filter(intake.IS_REJECTED) for df in selected_attempts.values()
        ]
        staged_repairs = read_repaired_rows(warehouse).withColumns(
            dict.fromkeys(["reason", "column_name"], lit(None))
        )
        outcome_expr = "struct(repair_id, string(reason) AS reason, string(column_name) AS column_name) AS outcome"
        outcomes = union_all(
            df.selectExpr(*RECORD_KEY, outcome_expr)
            for df in (staged_repairs, *failed_repairs)
        )
        updates = {
            name: expr(f"nvl2(outcome, outcome.{name}, {name})")
            for name in ("repair_id", "reason", "column_name")
        }
        updated_errors = errors.join(outcomes, RECORD_KEY, "left").withColumns(updates)
        warehouse.rewrite(
            LOAD_ERRORS, updated_errors.withColumn("closed", isnull("reason"))
        )


def read_repaired_rows(warehouse: Warehouse) -> DataFrame:
    """Return the record key, `repair_id`, `artist`, `title` and `ts` of every row staged by a repair."""
    select_exprs = {
        STAGING_EVENTS: ["artist", "song AS title", "ts"],
        STAGING_SONGS: ["artist_name AS artist", "title", "NULL AS ts"],
    }
    return union_all(
        warehouse.read(table, "repair_id IS NOT NULL", notes=True).selectExpr(
            f"'{source}' AS source",
            "path",
            "record_no",
            "repair_id",
            *select_exprs[table],
        )
        for table, source in SOURCES.items()
    )


def _select_repair_attempts(attempts: DataFrame) -> DataFrame:
    """Return the first valid attempt for each record key, or the last attempt if none is valid."""
    payload = struct(*[name for name in attempts.columns if name not in RECORD_KEY])
    sort_key = expr("(reason IS NOT NULL, IF(reason IS NULL, repair_id, ~repair_id))")
    return (
        attempts.groupBy(RECORD_KEY)
        .agg(min_by(payload, sort_key).alias("chosen"))
        .select(*RECORD_KEY, "chosen.*")
    )
