"""The main ETL job: reset the warehouse, load both JSON folders into staging, build the star tables.

Every step appends, so rerunning with a new run id duplicates the rows; `playmart.plans.refresh`
avoids this. Rerunning with the same id only runs the unfinished steps.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from playmart.config import EtlConfig
from playmart.operators.sizing import fits_one_task
from playmart.plans import progress
from playmart.plans.play_index import get_index_table
from playmart.plans.star import BUILT_OVER, Star, select_plays, songplay_rows
from playmart.schema import (
    CORE_TABLES,
    LOAD_ERRORS,
    QUARANTINE_TABLES,
    REJECTED_ROWS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    Table,
    fields,
)
from playmart.session import run_concurrently
from playmart.sources.field_map import read_field_map
from playmart.sources.files import JsonFolder
from playmart.sources.records import parse_events, parse_songs
from playmart.warehouse import Warehouse, intake
from playmart.warehouse.drafts import StagedWrite, distinct_as_dealt
from playmart.warehouse.pruning import in_load

# One row per completed step, plus a step 0 row at the start of each attempt.
RUN_LOG = Table(
    "run_log",
    fields(run_id="string", attempt="int", step_no="int", table_name="string"),
)

ALL_TABLES = (*CORE_TABLES, *QUARANTINE_TABLES, RUN_LOG)


def reset(warehouse: Warehouse) -> list[str]:
    """Drop and recreate the job's tables, including the quarantine tables and run log.

    Data written by this process is deleted. Data from earlier runs is no longer readable through the
    warehouse but stays on storage. Returns those orphaned folders; the reset is complete only if there are none.
    """
    # Drop the run log first so that an interrupted reset leaves no step marked as completed.
    orphaned_folders = warehouse.drop(
        *reversed(ALL_TABLES), get_index_table(STAGING_EVENTS)
    )
    warehouse.create(*ALL_TABLES)
    return orphaned_folders


def run(
    spark: SparkSession,
    config: EtlConfig,
    run_id: str,
    on_stored: Callable[[Table], None] | None = None,
) -> Warehouse:
    """Run the seven ETL steps, skipping any completed by earlier attempts of the same run.

    `on_stored` is called after a table's rows are written and before its step is marked as completed.
    If it raises, the run stops there.
    """
    warehouse = Warehouse.of(spark, config)
    warehouse.create(*ALL_TABLES)
    attempt = RunAttempt.begin(warehouse, run_id)

    def complete_step(table: Table) -> None:
        if on_stored:
            on_stored(table)
        attempt.record(CORE_TABLES.index(table) + 1, table.name)

    intake.append_validated_rows(
        warehouse,
        _read_source_records(spark, config, attempt.left_of(STAGING_TABLES)),
        run_id,
        complete_step,
    )
    build(
        warehouse,
        star_from_staging(warehouse),
        run_id,
        attempt.left_of(STAR_TABLES),
        complete_step,
    )
    progress.mark_processed(warehouse, run_id)
    return warehouse


@dataclass(frozen=True)
class RunAttempt:
    """A single attempt of a run, with the tables completed by earlier attempts."""

    warehouse: Warehouse
    run_id: str
    number: int
    finished: frozenset[str]

    @classmethod
    def begin(cls, warehouse: Warehouse, run_id: str) -> RunAttempt:
        """Read the run's progress from the run log and register a new attempt."""
        entries = warehouse.read(RUN_LOG).filter(col("run_id") == run_id)
        last_attempt, finished = entries.agg(
            F.max("attempt"), collect_set("table_name")
        ).first()
        attempt = cls(warehouse, run_id, (last_attempt or 0) + 1, frozenset(finished))
        attempt.record(0, None)
        return attempt

    def left_of(self, tables: tuple[Table, ...]) -> list[Table]:
        """Return the given tables that earlier attempts did not complete."""
        return [table for table in tables if table.name not in self.finished]

    def record(self, step_no: int, table_name: str | None) -> None:
        """Append a completed step to the run log."""
        values = map(lit, (self.run_id, self.number, step_no, table_name))
        entry = (
            self.warehouse.spark.range(1, numPartitions=1)
            .select(*values)
            .toDF(*RUN_LOG.columns)
        )
        self.warehouse.append(RUN_LOG, entry, f"{self.run_id}.{self.number}.{step_no}")


def read_delivered(spark: SparkSession, config: EtlConfig, table: Table) -> DataFrame:
    """Parse a staging table's configured source folder into records with validation results."""
    if table == STAGING_SONGS:
        return parse_songs(JsonFolder(spark, config.song_folder).records())
    field_map = read_field_map(spark, config.field_map)
    return parse_events(JsonFolder(spark, config.log_folder).records(), field_map)


def _read_source_records(
    spark: SparkSession, config: EtlConfig, tables: Sequence[Table]
) -> dict[Table, DataFrame]:
    """Read the source records for each staging table, listing the folders concurrently."""
    return dict(
        zip(
            tables,
            run_concurrently(
                spark,
                [partial(read_delivered, spark, config, table) for table in tables],
            ),
        )
    )


def load(
    warehouse: Warehouse, config: EtlConfig, load_id: str
) -> dict[Table, DataFrame]:
    """Append both JSON folders to staging, quarantining invalid records. Return the rows written per table."""
    warehouse.create(*STAGING_TABLES, LOAD_ERRORS)
    return intake.append_validated_rows(
        warehouse,
        _read_source_records(warehouse.spark, config, STAGING_TABLES),
        load_id,
    )


def star_from_staging(warehouse: Warehouse) -> Star:
    """Return the star schema over all rows in the warehouse's staging tables."""
    return Star(warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS))


def build(
    warehouse: Warehouse,
    star: Star,
    load_id: str,
    tables: Sequence[Table] = STAR_TABLES,
    on_stored: Callable[[Table], None] | None = None,
) -> dict[Table, DataFrame]:
    """Append to the star tables in order, quarantining invalid rows. Return the rows written per table."""
    warehouse.create(*tables, REJECTED_ROWS)
    for table in tables:
        _flag_duplicates(warehouse, table, load_id)
    prepartitioned = {}
    if SONGPLAYS in tables and not fits_one_task(star.events):
        deduplicate = partial(
            distinct_as_dealt, table=SONGPLAYS, slices=warehouse.slices
        )
        prepartitioned[SONGPLAYS] = intake.with_rejection_reason(
            songplay_rows(select_plays(star.events), star.catalog, deduplicate),
            SONGPLAYS,
        )
    validated = prepartitioned | star.checked(
        *[table for table in tables if table not in prepartitioned]
    )
    return intake.append_validated_rows(
        warehouse,
        {table: validated[table] for table in tables},
        load_id,
        on_stored,
        prepartitioned,
    )


def _flag_duplicates(warehouse: Warehouse, table: Table, load_id: str) -> None:
    """Set the `BUILT_OVER` marker for reports if a full build is about to append duplicate rows."""
    if any(warehouse.history(table)) and not warehouse.has_load(table, load_id):
        warehouse.stamp(table, BUILT_OVER, time.time_ns())


@dataclass(frozen=True)
class StrictStepResult:
    """The result of a strict build for one table: `committed`, `failed` or `skipped`."""

    table: Table
    candidate_rows: int
    violating_rows: int
    status: str


def build_strict(
    warehouse: Warehouse, star: Star, load_id: str
) -> list[StrictStepResult]:
    """Append to the star tables in order, stopping at the first table with an invalid row.

    All five are computed once as staged writes and counted from those, so a single run reports every
    violation. The failing table and all later ones are left unchanged.
    """
    spark = warehouse.spark
    warehouse.create(*STAR_TABLES)

    def stage_and_count(
        table: Table, validated: DataFrame
    ) -> tuple[list[StagedWrite], int, int]:
        staged_writes = intake.write_drafts(warehouse, table, validated, load_id)
        if not staged_writes:
            return [], warehouse.read(table, in_load(load_id)).count(), 0
        rejected_write, valid_write = staged_writes
        return [valid_write], valid_write.count(spark), rejected_write.count(spark)

    results = run_concurrently(
        spark,
        [
            partial(stage_and_count, *item)
            for item in star.checked(*STAR_TABLES).items()
        ],
    )
    steps, stopped = [], False
    for table, (staged_writes, valid_count, rejected_count) in zip(
        STAR_TABLES, results
    ):
        status = "skipped" if stopped else "failed" if rejected_count else "committed"
        stopped = status != "committed"
        if not stopped:
            _flag_duplicates(warehouse, table, load_id)
            warehouse.commit(*staged_writes)
        steps.append(
            StrictStepResult(
                table, valid_count + rejected_count, rejected_count, status
            )
        )
    warehouse.sweep(*STAR_TABLES, REJECTED_ROWS)
    return steps
