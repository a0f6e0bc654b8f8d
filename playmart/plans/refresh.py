"""Incremental refresh of stored star tables. Only missing rows are appended, so reruns are idempotent."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from playmart import scratch
from playmart.operators.abbreviations import with_dictionary_encoding
from playmart.operators.joins import find_missing_rows
from playmart.operators.sifting import subtract
from playmart.operators.sizing import fits_one_task
from playmart.plans import progress
from playmart.plans.play_index import build_load_filter
from playmart.plans.star import (
    CATALOG_ENTRY_COLUMNS,
    LONG_TEXT_COLUMNS,
    Star,
    catalog_entries,
    match_historical_plays,
    match_plays,
    select_plays,
)
from playmart.schema import (
    CORE_TABLES,
    QUARANTINE_TABLES,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    Table,
)
from playmart.session import run_concurrently
from playmart.warehouse import Warehouse, intake
from playmart.warehouse.drafts import distinct_as_dealt
from playmart.warehouse.pruning import (
    build_date_filter,
    collect_distinct_dates,
    in_load,
    build_month_filter,
)

# Every refresh reads the whole song catalog, so compact its small files once it exceeds this many loads.
CATALOG_LOADS = 16

SONGPLAYS_BY_MONTH = Table(
    "songplays_by_month", SONGPLAYS.value_fields, clock="start_time"
)


def refresh(
    warehouse: Warehouse, delivery: Mapping[Table, DataFrame], load_id: str
) -> dict[Table, DataFrame]:
    """Stage a delivery's parsed records, update the star tables and return the added rows.

    Afterwards each star table matches a full build over all staged rows, including loads that were
    only staged or whose refresh was interrupted. Previously processed event loads are reread only if
    they contain plays of a new song.
    """
    warehouse.create(*CORE_TABLES, *QUARANTINE_TABLES)
    intake.append_validated_rows(warehouse, delivery, load_id)
    event_loads, song_loads = (
        progress.get_pending_loads(warehouse, table) for table in STAGING_TABLES
    )
    pending_star = Star(
        *map(
            warehouse.read,
            STAGING_TABLES,
            (in_load(*event_loads), in_load(*song_loads)),
        )
    )
    new_plays = match_plays(
        select_plays(pending_star.events),
        catalog_entries(warehouse.read(STAGING_SONGS)),
    )
    dimensions = {
        table: pending_star.candidates(table)
        for table in STAR_TABLES
        if table != SONGPLAYS
    }
    with scratch.temporary_folder(warehouse.spark) as folder:
        new_entries = _find_new_catalog_entries(
            pending_star.catalog,
            warehouse.read(STAGING_SONGS, ~in_load(*song_loads)),
            folder,
        )
        load_filter = build_load_filter(
            warehouse, STAGING_EVENTS, new_entries
        ) & ~in_load(*event_loads)
        historical_events = warehouse.read(STAGING_EVENTS, load_filter)
        facts = new_plays.unionByName(
            match_historical_plays(select_plays(historical_events), new_entries, folder)
        )
        added_rows = append_missing_rows(
            warehouse, {SONGPLAYS: facts, **dimensions}, load_id
        )
    progress.mark_processed(warehouse, load_id)
    if len(warehouse.writes(STAGING_SONGS)) > CATALOG_LOADS:
        progress.rewrite_staging(
            warehouse,
            STAGING_SONGS,
            warehouse.read(STAGING_SONGS, notes=True).hint("rebalance"),
        )
        warehouse.sweep(STAGING_SONGS)
    return added_rows


def backfill(
    warehouse: Warehouse, existing_star: Star, new_songs: DataFrame, load_id: str
) -> DataFrame:
    """Append and return the facts for historical plays of late-arriving songs."""
    with scratch.temporary_folder(warehouse.spark) as folder:
        backfill_facts = match_historical_plays(
            select_plays(existing_star.events),
            _find_new_catalog_entries(new_songs, existing_star.catalog, folder),
            folder,
        )
        return append_missing_rows(warehouse, {SONGPLAYS: backfill_facts}, load_id)[
            SONGPLAYS
        ]


def _find_new_catalog_entries(
    new_songs: DataFrame, existing_songs: DataFrame, folder: str
) -> DataFrame:
    """Return the catalog entries in `new_songs` that are not already in `existing_songs`.

    The result is materialized because its actual size determines whether historical plays are
    shuffled or only scanned.
    """
    return scratch.materialize(
        find_missing_rows(
            catalog_entries(new_songs),
            catalog_entries(existing_songs),
            CATALOG_ENTRY_COLUMNS,
        ),
        folder,
    )


def append_missing_rows(
    warehouse: Warehouse,
    candidates: Mapping[Table, DataFrame],
    load_id: str,
    ignoring: Collection[str] = (),
) -> dict[Table, DataFrame]:
    """Append the candidate rows missing from each table and return the added rows.

    Candidates for `songplays` may contain duplicates; all others must be distinct. Rows are compared on
    all columns except the surrogate key and those in `ignoring`. Fact and time rows are compared only
    against stored rows from the candidates' dates.
    """
    prepartitioned_tables = set()

    def find_new_rows(table: Table, folder: str) -> DataFrame:
        compare_columns = [name for name in table.value_columns if name not in ignoring]
        if not table.clock:
            return find_missing_rows(
                candidates[table], warehouse.read(table), compare_columns
            )
        candidate_rows = scratch.materialize(candidates[table], folder, dense=True)
        new_rows = subtract(
            candidate_rows,
            warehouse.read(
                table,
                build_date_filter(
                    table, collect_distinct_dates(candidate_rows, table.clock)
                ),
            ),
            compare_columns,
            folder,
        )
        if table != SONGPLAYS:
            return new_rows
        if fits_one_task(candidate_rows):
            return new_rows.distinct()
        prepartitioned_tables.add(table)
        return with_dictionary_encoding(
            new_rows,
            LONG_TEXT_COLUMNS,
            partial(distinct_as_dealt, table=table, slices=warehouse.slices),
            candidate_rows,
        )

    with scratch.temporary_folder(warehouse.spark) as folder:
        missing_dfs = run_concurrently(
            warehouse.spark, [partial(find_new_rows, t, folder) for t in candidates]
        )
        validated_dfs = {
            table: intake.with_rejection_reason(df, table)
            for table, df in zip(candidates, missing_dfs)
        }
        return intake.append_validated_rows(
            warehouse, validated_dfs, load_id, dealt=prepartitioned_tables
        )


def merge_month_partitions(
    warehouse: Warehouse, facts: DataFrame
) -> list[tuple[int, int]]:
    """Overwrite each month partition in `facts` with the deduplicated union of its stored and new facts.

    Other partitions are neither read nor modified. Returns the overwritten (year, month) pairs.
    """
    table = SONGPLAYS_BY_MONTH
    warehouse.create(table)
    with scratch.temporary_folder(warehouse.spark) as folder:
        facts = scratch.materialize(facts.distinct(), folder)
        days = collect_distinct_dates(facts, table.clock)
        months = sorted({(day.year, day.month) for day in days})
        # Stored facts are already distinct, so they can be copied without a shuffle.
        new_facts = find_missing_rows(
            facts, warehouse.read(table, build_date_filter(table, days)), table.columns
        )
        warehouse.replace(
            table,
            warehouse.read(table, build_month_filter(months)).unionByName(new_facts),
        )
    return months


def count_facts_per_month(warehouse: Warehouse, name: str) -> DataFrame:
    """Count the stored facts per `year` and `month`, using `name` as the count column's name."""
    facts = warehouse.spark.table(warehouse.name_of(SONGPLAYS_BY_MONTH))
    return facts.groupBy("year", "month").agg(count("*").alias(name))
