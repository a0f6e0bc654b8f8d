"""Entry points that run each batch job end to end on a data folder, using a new scratch warehouse."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from playmart import scratch
from playmart.config import EtlConfig
from playmart.functions.clock import epoch_millis
from playmart.operators.joins import union_all
from playmart.plans import (
    dimensions,
    erasure,
    etl,
    progress,
    refresh,
    repairs,
    summaries,
    withdrawal,
)
from playmart.plans.star import Source, Star, select_plays, songplay_rows
from playmart.schema import (
    ARTISTS,
    CORE_TABLES,
    LOAD_ERRORS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    USERS,
    Table,
)
from playmart.session import run_concurrently
from playmart.sources.dataset import Dataset
from playmart.sources.file_names import unpack_archive
from playmart.sources.files import JsonFolder
from playmart.sources.records import select_valid_records, parse_events, parse_songs
from playmart.streaming.replay import build_delivery_filters
from playmart.warehouse import Warehouse, intake, layout
from playmart.warehouse.pruning import build_month_filter

INITIAL = "initial"
DELIVERY = "delivery"
REPEAT = "repeat"
RETENTION_DAYS = 56


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the delivery, run all seven ETL steps, and count the stored and rejected rows."""
    warehouse = etl.run(spark, _unpack_delivery(Dataset(spark, data_dir)), INITIAL)
    counts = summaries.table_counts(warehouse, CORE_TABLES, "row_count")
    return summaries.with_rejected_counts(counts, warehouse)


def rerun_etl_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job twice without a reset, showing that rows are duplicated and ids keep incrementing."""
    config = _unpack_delivery(Dataset(spark, data_dir))
    reports = []
    for run_no, run_id in enumerate((INITIAL, REPEAT), 1):
        warehouse = etl.run(spark, config, run_id)
        metrics = ("row_count", "distinct_rows", "distinct_ids", "max_id")
        counts = summaries.table_counts(warehouse, CORE_TABLES, *metrics)
        reports.append(
            scratch.materialize(
                counts.selectExpr(f"{run_no} AS run_no", "table_name", *metrics)
            )
        )
    return union_all(reports)


def resume_etl_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure after the users table is written, then resume the job."""
    config = _unpack_delivery(Dataset(spark, data_dir))

    def interrupt_after_users(table: Table) -> None:
        if table == USERS:
            raise InterruptedError

    with suppress(InterruptedError):
        etl.run(spark, config, INITIAL, on_stored=interrupt_after_users)
    warehouse = etl.run(spark, config, INITIAL)
    steps = warehouse.read(etl.RUN_LOG).selectExpr(
        "step_no", "table_name", "attempt AS finished_in_attempt"
    )
    counts = summaries.table_counts(
        warehouse, CORE_TABLES, "row_count", "distinct_rows"
    )
    return steps.join(counts, ["step_no", "table_name"])


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a warehouse, reset it, and list the columns of its now empty tables."""
    warehouse = _create_populated_warehouse(Dataset(spark, data_dir), STAR_TABLES)
    etl.reset(warehouse)
    return summaries.list_columns(warehouse, CORE_TABLES)


def load_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the log files and load them into staging using the field map."""
    dataset = Dataset(spark, data_dir)
    folder = JsonFolder(
        spark, unpack_archive(dataset.log_files, scratch.create_temp_folder(spark))
    )
    return _load_staging_table(
        spark, STAGING_EVENTS, parse_events(folder.records(), dataset.field_map)
    )


def load_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the song files and load them into staging, mapping JSON keys to columns by name."""
    dataset = Dataset(spark, data_dir)
    folder = JsonFolder(
        spark, unpack_archive(dataset.song_files, scratch.create_temp_folder(spark))
    )
    return _load_staging_table(spark, STAGING_SONGS, parse_songs(folder.records()))


def load_staging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery to already populated staging tables and reconcile the row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_populated_warehouse(dataset)
    intake.append_validated_rows(warehouse, _get_source_records(dataset), DELIVERY)

    def get_load_stats(table: Table, archive: DataFrame) -> DataFrame:
        counts = spark.table(warehouse.name_of(table)).selectExpr(
            f"count_if(load_id = '{INITIAL}') AS rows_before",
            f"count_if(load_id = '{DELIVERY}') AS rows_loaded",
            "count(*) AS rows_after",
            f"count(DISTINCT {table.identity}) AS distinct_ids",
            f"max({table.identity}) AS max_id",
        )
        file_count = archive.selectExpr("count(*)").scalar()
        return counts.withColumns({"table_name": lit(table.name), "files": file_count})

    load_stats = get_load_stats(STAGING_EVENTS, dataset.log_files).union(
        get_load_stats(STAGING_SONGS, dataset.song_files)
    )
    return summaries.with_rejected_counts(load_stats, warehouse).selectExpr(
        "table_name",
        "files",
        "rows_before",
        "rows_loaded",
        "rejected_rows AS rows_rejected",
        "rows_after",
        "distinct_ids",
        "max_id",
    )


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by joining each play to every catalog song with the same artist and title."""
    return _build_star_table(spark, data_dir, SONGPLAYS)


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension: every version of every user with at least one play."""
    return _build_star_table(spark, data_dir, USERS)


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song dimension: every version of every catalog song."""
    return _build_star_table(spark, data_dir, SONGS)


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension: every version of every catalog artist."""
    return _build_star_table(spark, data_dir, ARTISTS)


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: the calendar fields of every second with an event."""
    return _build_star_table(spark, data_dir, TIME)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five star tables in order, and count their rows, distinct keys and rejected rows."""
    warehouse = _create_empty_warehouse(Dataset(spark, data_dir))
    etl.build(warehouse, Star.of(spark, data_dir), INITIAL)
    counts = summaries.table_counts(
        warehouse, STAR_TABLES, "row_count", "distinct_keys"
    )
    return summaries.with_rejected_counts(counts, warehouse)


def build_star_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star tables, stopping at the first with an invalid row, and report each step's status."""
    warehouse = _create_empty_warehouse(Dataset(spark, data_dir))
    steps = etl.build_strict(warehouse, Star.of(spark, data_dir), INITIAL)
    return union_all(
        warehouse.read(step.table).selectExpr(
            f"{step_no} AS step_no",
            f"'{step.table.name}' AS table_name",
            f"{step.candidate_rows}L AS candidate_rows",
            f"{step.violating_rows}L AS violating_rows",
            f"'{step.status}' AS status",
            "count(*) AS stored_rows",
        )
        for step_no, step in enumerate(steps, 1)
    )


def refresh_star_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh existing star tables twice with the same delivery, and count the rows each pass added."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_populated_warehouse(dataset, STAR_TABLES)
    for load_id in (DELIVERY, REPEAT):
        refresh.refresh(warehouse, _get_source_records(dataset), load_id)
    return union_all(
        spark.table(warehouse.name_of(table)).selectExpr(
            f"'{table.name}' AS table_name",
            f"count_if(load_id = '{INITIAL}') AS rows_before",
            f"count_if(load_id = '{DELIVERY}') AS rows_added",
            f"count_if(load_id = '{REPEAT}') AS rows_added_again",
            "count(*) AS rows_after",
        )
        for table in STAR_TABLES
    )


def backfill_late_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, then backfill and return the facts for earlier plays of late-arriving songs."""
    dataset = Dataset(spark, data_dir)
    star = Star(dataset.events, dataset.catalog)
    warehouse = _create_empty_warehouse(dataset)
    etl.build(warehouse, star, INITIAL, (SONGPLAYS,))
    backfilled = refresh.backfill(
        warehouse, star, select_valid_records(dataset.song_records), DELIVERY
    )
    return backfilled.drop(SONGPLAYS.identity)


def replace_songplay_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts partitioned by month, merge the incoming logs, and compare monthly row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, refresh.SONGPLAYS_BY_MONTH)
    warehouse.replace(
        refresh.SONGPLAYS_BY_MONTH,
        Star(dataset.events, dataset.catalog).rows(SONGPLAYS),
    )
    counts_before = scratch.materialize(
        refresh.count_facts_per_month(warehouse, "rows_before")
    )
    plays = scratch.materialize(select_plays(select_valid_records(dataset.log_records)))
    incoming_facts = intake.filter_valid_rows(
        songplay_rows(plays, dataset.catalog), SONGPLAYS
    )
    is_replaced = build_month_filter(
        refresh.merge_month_partitions(warehouse, incoming_facts)
    )
    return (
        refresh.count_facts_per_month(warehouse, "rows_after")
        .join(counts_before, ["year", "month"], "left")
        .fillna(0, ["rows_before"])
        .select(
            "year", "month", is_replaced.alias("replaced"), "rows_before", "rows_after"
        )
    )


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `current_users` and upsert the incoming log records into it."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, dimensions.CURRENT_USERS)
    warehouse.replace(dimensions.CURRENT_USERS, dimensions.users_latest(dataset.events))
    return dimensions.upsert_users(warehouse, select_valid_records(dataset.log_records))


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `current_songs` and upsert the incoming new and corrected songs into it."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, dimensions.CURRENT_SONGS)
    current_songs = dimensions.songs_latest(
        intake.filter_valid_rows(dataset.catalog, SONGS)
    )
    warehouse.replace(dimensions.CURRENT_SONGS, current_songs)
    return dimensions.upsert_songs(
        warehouse, select_valid_records(dataset.song_records)
    )


def users_latest(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per user, with the name and level from their latest play."""
    return dimensions.users_latest(Star.of(spark, source).events)


def user_level_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's free and paid periods, with validity intervals."""
    return dimensions.user_level_history(Star.of(spark, source).events)


def artists_latest(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per artist id, with the latest non-empty values."""
    return dimensions.artists_latest(Star.of(spark, source).catalog)


def denormalize_songplays(spark: SparkSession, source: Source) -> DataFrame:
    """Build a wide table of plays with user, song, artist and time attributes."""
    table = dimensions.WIDE_SONGPLAYS
    wide = dimensions.wide_songplays(Star.of(spark, source))
    return Warehouse.in_scratch(spark, table).append(table, wide, INITIAL)


def layout_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts and artists co-bucketed by artist id, then aggregate per artist from the buckets."""
    warehouse = Warehouse.in_scratch(spark)
    etl.build(warehouse, Star.of(spark, data_dir), INITIAL, (SONGPLAYS, ARTISTS))

    def aggregate_by_artist(facts: DataFrame, artists: DataFrame) -> DataFrame:
        play_stats = facts.groupBy("artist_id").agg(
            count("*").alias("plays"),
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
        )
        version_counts = artists.groupBy("artist_id").agg(
            count("*").alias("artist_rows")
        )
        return version_counts.join(
            play_stats.hint("merge"), "artist_id", "left"
        ).fillna(0, ["plays"])

    return layout.apply_per_slice(warehouse, (SONGPLAYS, ARTISTS), aggregate_by_artist)


def layout_sorted_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star tables ordered by their sort keys, and verify the sort order in the files."""
    tables = tuple(table for table in STAR_TABLES if table.sort_key)
    warehouse = _create_empty_warehouse(Dataset(spark, data_dir))
    etl.build(warehouse, Star.of(spark, data_dir), INITIAL, tables)
    return union_all(layout.check_sort_order(warehouse, table) for table in tables)


def compact_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the star tables with two deliveries, compact small files, and verify rows, slices and sort order."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_populated_warehouse(dataset, STAR_TABLES, least_slices=4)
    for delivery_no, delivery_filter in enumerate(
        build_delivery_filters(
            [dataset.log_files, dataset.song_files], epoch_millis("arrived_at"), 2
        )
    ):
        delivery = {
            table: records.filter(delivery_filter)
            for table, records in _get_source_records(dataset).items()
        }
        refresh.refresh(warehouse, delivery, f"{DELIVERY}{delivery_no}")

    def compact() -> None:
        run_concurrently(
            spark, [partial(layout.compact, warehouse, table) for table in STAR_TABLES]
        )

    return summaries.audit_layout_change(
        warehouse, STAR_TABLES, compact
    ).withColumnRenamed("split_keys", "split_artists")


def withdraw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and build all tables, roll back the first day's files twice, and count the rows each pass removed."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_populated_warehouse(dataset)
    intake.append_validated_rows(warehouse, _get_source_records(dataset), DELIVERY)
    etl.build(warehouse, etl.star_from_staging(warehouse), INITIAL)
    archives = (dataset.log_files, dataset.song_files)
    arrival_date = col("arrived_at").cast("date")
    first_date = union_all(archives).agg(F.min(arrival_date)).first()[0]
    files = {
        table: archive.filter(arrival_date == first_date)
        for table, archive in zip(STAGING_TABLES, archives)
    }

    def get_row_counts() -> dict[str, int]:
        return dict(
            summaries.table_counts(warehouse, CORE_TABLES, "row_count")
            .drop("step_no")
            .collect()
        )

    counts = [get_row_counts()]
    for _ in range(2):
        withdrawal.withdraw(warehouse, files)
        counts.append(get_row_counts())
    before, after_first, after_second = counts
    rows = [
        (
            name,
            n,
            n - after_first[name],
            after_first[name] - after_second[name],
            after_second[name],
        )
        for name, n in before.items()
    ]
    schema = "table_name string, rows_before long, rows_removed long, rows_removed_again long, rows_after long"
    return spark.createDataFrame(rows, schema)


def reload_repaired_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery, apply repairs to its rejected records twice, and report each load error's status."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, *STAGING_TABLES, LOAD_ERRORS)
    intake.append_validated_rows(warehouse, _get_source_records(dataset), INITIAL)
    for load_id in (DELIVERY, REPEAT):
        repairs.reload_repaired(warehouse, dataset.repairs, dataset.field_map, load_id)
    report_cols = ("artist", "title", "ts")
    staged = repairs.read_repaired_rows(warehouse).groupBy(repairs.RECORD_KEY)
    staged = staged.agg(
        count("*").alias("staged_rows"),
        *[F.min(name).alias(name) for name in report_cols],
    )
    load_errors = warehouse.read(LOAD_ERRORS, notes=True).join(
        staged, repairs.RECORD_KEY, "left"
    )
    return load_errors.selectExpr(
        *repairs.RECORD_KEY,
        "IF(closed, 'closed', 'open') AS status",
        "repair_id",
        "reason",
        "column_name",
        "ifnull(staged_rows, 0) AS staged_rows",
        *report_cols,
    )


def erase_inactive_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a warehouse, erase the PII of users inactive for over eight weeks, and list those users."""
    warehouse = _create_populated_warehouse(Dataset(spark, data_dir), STAR_TABLES)
    erased = erasure.erase_inactive(warehouse, RETENTION_DAYS)
    warehouse.sweep(*erasure.ERASED_TABLES)
    remaining = erasure.count_rows_per_listener(warehouse).selectExpr(
        "user_id", "event_rows + fact_rows + user_rows AS rows_left"
    )
    return erased.join(remaining, "user_id", "left").fillna(0, ["rows_left"])


def _unpack_delivery(dataset: Dataset) -> EtlConfig:
    """Unpack the archived delivery into temp folders and return a config for loading it into a new warehouse."""
    root = scratch.create_temp_folder(dataset.spark)
    log_folder, song_folder = run_concurrently(
        dataset.spark,
        [
            partial(unpack_archive, dataset.log_files, f"{root}/logs"),
            partial(unpack_archive, dataset.song_files, f"{root}/songs"),
        ],
    )
    slices = layout.estimate_slice_count(dataset.log_files)
    return EtlConfig(
        log_folder,
        song_folder,
        dataset.field_map_location,
        f"{root}/warehouse",
        slices=slices,
    )


def _get_source_records(dataset: Dataset) -> dict[Table, DataFrame]:
    return {STAGING_EVENTS: dataset.log_records, STAGING_SONGS: dataset.song_records}


def _create_empty_warehouse(dataset: Dataset) -> Warehouse:
    return Warehouse.in_scratch(
        dataset.spark, slices=layout.estimate_slice_count(dataset.events)
    )


def _create_populated_warehouse(
    dataset: Dataset, star_tables: tuple[Table, ...] = (), least_slices: int = 1
) -> Warehouse:
    """Create a scratch warehouse with the dataset's staging tables and the given star tables built from them."""
    slices = max(layout.estimate_slice_count(dataset.events), least_slices)
    warehouse = Warehouse.in_scratch(
        dataset.spark, *STAGING_TABLES, LOAD_ERRORS, slices=slices
    )
    run_concurrently(
        dataset.spark,
        [
            partial(warehouse.append, STAGING_EVENTS, dataset.events, INITIAL),
            partial(warehouse.append, STAGING_SONGS, dataset.catalog, INITIAL),
            partial(
                etl.build,
                warehouse,
                Star(dataset.events, dataset.catalog),
                INITIAL,
                star_tables,
            ),
        ],
    )
    if star_tables:
        progress.mark_processed(warehouse)
    return warehouse


def _load_staging_table(
    spark: SparkSession, table: Table, records: DataFrame
) -> DataFrame:
    warehouse = Warehouse.in_scratch(spark, table, LOAD_ERRORS)
    return intake.append_validated_rows(warehouse, {table: records}, INITIAL)[table]


def _build_star_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return etl.build(
        _create_empty_warehouse(dataset),
        Star(dataset.events, dataset.catalog),
        INITIAL,
        (table,),
    )[table]
