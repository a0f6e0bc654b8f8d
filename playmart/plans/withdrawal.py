"""Rollback of a faulty delivery, preserving rows that can still be derived from other loads."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from playmart import scratch
from playmart.functions.clock import millis_to_timestamp
from playmart.operators.joins import (
    lookup,
    find_missing_rows,
    null_safe_anti_join,
    union_all,
)
from playmart.operators.sifting import split_by_candidate_keys, subtract
from playmart.operators.sizing import fits_broadcast
from playmart.plans import progress
from playmart.plans.star import (
    CATALOG_ENTRY_COLUMNS,
    Star,
    catalog_entries,
    match_historical_plays,
    select_plays,
)
from playmart.schema import (
    CORE_TABLES,
    LOAD_ERRORS,
    SONGPLAYS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    Table,
)
from playmart.session import run_concurrently
from playmart.sources.records import SOURCES
from playmart.warehouse import Warehouse, layout
from playmart.warehouse.intake import filter_valid_rows


def withdraw(warehouse: Warehouse, files: Mapping[Table, DataFrame]) -> None:
    """Delete the records loaded from the given files, along with the rows that depend on them.

    `files` lists the `path` values to withdraw for each staging table. A star row is deleted if it derives
    from a withdrawn record and cannot be derived from the remaining records. All other rows keep their
    ids, and tables with no deletions are not rewritten. Staging is updated after the star tables, so an
    interrupted withdrawal can be completed by rerunning it.
    """
    warehouse.create(*CORE_TABLES, LOAD_ERRORS)
    spark = warehouse.spark

    def filter_staging_by_path(table: Table, how: str) -> DataFrame:
        return lookup(
            warehouse.read(table, notes=True),
            paths[table],
            ["path"],
            how,
            spread_by=[table.identity],
        )

    with scratch.temporary_folder(spark) as folder:
        # Materialize the paths so the broadcast decision uses their size rather than their source table's.
        paths = {
            t: scratch.materialize(files[t].select("path").distinct(), folder)
            for t in STAGING_TABLES
        }
        withdrawn = {
            table: scratch.materialize(
                filter_staging_by_path(table, "left_semi"), folder
            )
            for table in STAGING_TABLES
        }
        affected_tables = [table for table, df in withdrawn.items() if not df.isEmpty()]
        if affected_tables:
            remaining = {
                table: filter_staging_by_path(table, "left_anti")
                for table in STAGING_TABLES
            }
            stars = Star(*withdrawn.values()), Star(*remaining.values())
            run_concurrently(
                spark,
                [
                    partial(_delete_withdrawn_rows, warehouse, table, *stars, folder)
                    for table in STAR_TABLES
                ],
            )
            run_concurrently(
                spark,
                [
                    partial(progress.rewrite_staging, warehouse, t, remaining[t])
                    for t in affected_tables
                ],
            )
    _delete_load_errors(warehouse, files)


def _delete_withdrawn_rows(
    warehouse: Warehouse, table: Table, withdrawn: Star, remaining: Star, folder: str
) -> None:
    """Delete the rows of a star table that can no longer be derived after the withdrawal.

    Only rows derived from withdrawn records need checking, so the history is scanned but rarely shuffled.
    """
    compare_columns = table.value_columns
    if table == SONGPLAYS:
        affected_rows, remaining_rows = _find_affected_facts(
            withdrawn, remaining, folder
        )
    else:
        affected_rows = scratch.materialize(withdrawn.rows(table), folder)
        remaining_rows = remaining.rows(table)
    if table == TIME:
        remaining_rows = _prefilter_star_events(
            affected_rows, ["start_time"], remaining, folder
        ).rows(TIME)
    rows_to_delete = scratch.materialize(
        find_missing_rows(affected_rows, remaining_rows, compare_columns), folder
    )
    if rows_to_delete.isEmpty():
        return
    if table.identity and not fits_broadcast(rows_to_delete):
        candidate_rows = scratch.materialize(
            split_by_candidate_keys(
                warehouse.read(table), rows_to_delete, compare_columns, folder
            )[0],
            folder,
        )
        retained_rows = null_safe_anti_join(
            candidate_rows, rows_to_delete, compare_columns
        )
        rows_to_delete = scratch.materialize(
            candidate_rows.select(table.identity).subtract(
                retained_rows.select(table.identity)
            ),
            folder,
        )
    if fits_broadcast(rows_to_delete):
        layout.rewrite_table(
            warehouse,
            table,
            lambda df: null_safe_anti_join(
                df, broadcast(rows_to_delete), rows_to_delete.columns
            ),
            rows_to_delete,
        )
    else:
        warehouse.rewrite(
            table,
            subtract(
                warehouse.read(table), rows_to_delete, rows_to_delete.columns, folder
            ),
        )


def _find_affected_facts(
    withdrawn: Star, remaining: Star, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the facts from withdrawn plays or removed catalog entries, and remaining facts that may match them."""
    removed_entries = find_missing_rows(
        catalog_entries(withdrawn.catalog),
        catalog_entries(remaining.catalog),
        CATALOG_ENTRY_COLUMNS,
    )
    removed_song_facts = match_historical_plays(
        select_plays(remaining.events),
        scratch.materialize(removed_entries, folder),
        folder,
    )
    withdrawn_play_facts = Star(
        withdrawn.events, remaining.catalog.unionByName(withdrawn.catalog)
    ).matches()
    affected_facts = scratch.materialize(
        withdrawn_play_facts.unionByName(
            filter_valid_rows(removed_song_facts, SONGPLAYS)
        ).distinct(),
        folder,
    )
    return (
        affected_facts,
        _prefilter_star_events(
            affected_facts, ["start_time", "session_id"], remaining, folder
        ).matches(),
    )


def _prefilter_star_events(
    df: DataFrame, join_keys: list[str], star: Star, folder: str
) -> Star:
    """Return `star` with only the events that may match `df` on `join_keys`. False positives may remain."""
    candidate_events, _ = split_by_candidate_keys(
        star.events.withColumn("start_time", millis_to_timestamp("ts")),
        df,
        join_keys,
        folder,
    )
    return Star(candidate_events, star.catalog)


def _delete_load_errors(warehouse: Warehouse, files: Mapping[Table, DataFrame]) -> None:
    """Delete the rejected records of withdrawn files so that a later repair cannot reload them."""
    withdrawn_files = union_all(
        files[table].select(lit(source).alias("source"), "path")
        for table, source in SOURCES.items()
    )
    filter_errors = partial(
        lookup,
        warehouse.read(LOAD_ERRORS, notes=True),
        withdrawn_files,
        withdrawn_files.columns,
        spread_by=["record_no"],
    )
    if not filter_errors("left_semi").isEmpty():
        warehouse.rewrite(LOAD_ERRORS, filter_errors("left_anti"))
