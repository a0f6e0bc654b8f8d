"""Tests for warehouse resets, ETL runs, resumed runs and incremental refreshes."""

from collections import Counter
from datetime import datetime

import pytest

from playmart.config import EtlConfig
from playmart.plans import dimensions, etl, progress, queries, refresh, summaries
from playmart.plans.play_index import get_index_table, build_load_filter
from playmart.plans.star import Star
from playmart.reports import queries as reports
from playmart.schema import (
    CORE_TABLES,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
)
from playmart.sources.dataset import Dataset
from playmart.sources.records import select_valid_records
from playmart.warehouse import Warehouse
from tests.support import (
    to_multiset,
    make_catalog_df,
    make_events_df,
    log_line,
    millis,
    make_play_event,
    song,
    values,
    write_delivery,
)

# The last record is intentionally truncated.
LOG_LINES = [
    log_line(make_play_event()),
    log_line(make_play_event(song="Later")),
    log_line(make_play_event(user_id="")),
    '{"torn',
]
EXPECTED_ROW_AND_REJECT_COUNTS = [
    (3, 1),
    (1, 0),
    (2, 0),
    (1, 1),
    (1, 0),
    (1, 0),
    (1, 0),
]


def get_row_and_reject_counts(warehouse):
    counts_df = summaries.with_rejected_counts(
        summaries.table_counts(warehouse, CORE_TABLES, "row_count"), warehouse
    )
    return [
        (row.row_count, row.rejected_rows)
        for row in counts_df.orderBy("step_no").collect()
    ]


def run_refresh(warehouse, config, load_id):
    delivery = {
        table: etl.read_delivered(warehouse.spark, config, table)
        for table in STAGING_TABLES
    }
    return refresh.refresh(warehouse, delivery, load_id)


def test_run_interrupted_at_every_step_matches_uninterrupted_run(spark, tmp_path):
    config = write_delivery(tmp_path, LOG_LINES, [song()])
    warehouse = Warehouse(spark, config.warehouse)
    files_by_table = {}

    def interrupt_once(table):
        if table not in files_by_table:
            files_by_table[table] = sorted(warehouse.read(table).inputFiles())
            raise InterruptedError

    for _ in CORE_TABLES:
        with pytest.raises(InterruptedError):
            etl.run(spark, config, "run", interrupt_once)
    etl.run(spark, config, "run", interrupt_once)
    etl.run(spark, config, "run", interrupt_once)

    assert get_row_and_reject_counts(warehouse) == EXPECTED_ROW_AND_REJECT_COUNTS
    assert {
        table: sorted(warehouse.read(table).inputFiles()) for table in CORE_TABLES
    } == files_by_table
    completed_steps_df = warehouse.read(etl.RUN_LOG).filter("step_no > 0")
    assert to_multiset(completed_steps_df, "step_no", "attempt") == Counter(
        (step, step + 1) for step in range(1, 8)
    )


def test_reset_leaves_empty_tables_with_declared_schema(spark, awkward_dir):
    expected = [
        (table.name, position, field.name, field.type, 0)
        for table in CORE_TABLES
        for position, field in enumerate(table.fields, 1)
    ]
    assert len(expected) == 61
    assert to_multiset(queries.reset_warehouse(spark, awkward_dir)) == Counter(expected)


def test_refresh_matches_full_build_and_preserves_existing_ids(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(refresh, "CATALOG_LOADS", 1)
    run_refresh(warehouse, write_delivery(tmp_path / "one", LOG_LINES, [song()]), "one")
    old_facts = to_multiset(warehouse.read(SONGPLAYS))
    log_lines = [*LOG_LINES[:1], log_line(make_play_event(user_id=2, ts=0))]
    config = write_delivery(
        tmp_path / "two", log_lines, [song(title="Later", song_id="S2")]
    )
    added = run_refresh(warehouse, config, "two")

    assert to_multiset(added[SONGPLAYS], "user_id", "song_id") == Counter(
        [(2, "S1"), (1, "S2")]
    )
    assert len(warehouse.writes(STAGING_SONGS)) == 1 and not progress.get_pending_loads(
        warehouse, STAGING_SONGS
    )
    assert old_facts < to_multiset(warehouse.read(SONGPLAYS))
    assert values(warehouse.read(SONGPLAYS), "songplay_id") == [0, 1, 2, 3]
    for table in STAR_TABLES:
        assert to_multiset(warehouse.read(table), *table.value_columns) == to_multiset(
            etl.star_from_staging(warehouse).rows(table)
        )


def test_refresh_interrupted_after_any_commit_recovers_with_new_load_id(
    spark, warehouse, tmp_path
):
    class InterruptingWarehouse(Warehouse):
        def commit(self, *pending_writes):
            super().commit(*pending_writes)
            if pending_writes[-1].table == interrupt_after:
                raise InterruptedError

    unmatched_plays = [
        log_line(make_play_event(song=table.name)) for table in CORE_TABLES
    ]
    run_refresh(warehouse, write_delivery(tmp_path / "old", unmatched_plays, []), "old")
    new_songs = [
        song(title=table.name, song_id=table.name, artist_id=table.name)
        for table in CORE_TABLES
    ]
    for i, interrupt_after in enumerate(CORE_TABLES):
        config = write_delivery(
            tmp_path / str(i),
            [log_line(make_play_event(user_id=i, ts=i * 1000))],
            new_songs[: i + 1],
        )
        with pytest.raises(InterruptedError):
            run_refresh(
                InterruptingWarehouse(spark, warehouse.location), config, f"stopped{i}"
            )
    run_refresh(warehouse, config, "last")
    assert warehouse.read(SONGPLAYS).count() == len(CORE_TABLES)
    for table in STAR_TABLES:
        assert to_multiset(warehouse.read(table), *table.value_columns) == to_multiset(
            etl.star_from_staging(warehouse).rows(table)
        )


def test_refresh_processes_pending_loads_and_reports_deduplicate_plays(spark, tmp_path):
    config = write_delivery(tmp_path, LOG_LINES[:2], [song()])
    warehouse = etl.run(spark, config, "one")
    etl.load(
        warehouse,
        write_delivery(tmp_path / "two", [], [song(title="Later", song_id="S2")]),
        "two",
    )
    assert values(refresh.refresh(warehouse, {}, "three")[SONGPLAYS], "song_id") == [
        "S2"
    ]
    etl.run(spark, config, "four")
    assert warehouse.read(SONGPLAYS).count() == 4
    assert values(reports.top_songs(spark, warehouse), "plays") == [1, 1]


def test_files_scanned_for_new_song_do_not_grow_with_history(spark, warehouse):
    def get_load_ids(title):
        load_filter = build_load_filter(
            warehouse,
            STAGING_EVENTS,
            make_events_df(spark, make_play_event(song=title)),
        )
        staged_df = spark.table(warehouse.name_of(STAGING_EVENTS))
        return values(
            staged_df.filter(load_filter).select("load_id").distinct(), "load_id"
        )

    warehouse.create(STAGING_EVENTS)
    for i in range(50):
        warehouse.append(
            STAGING_EVENTS,
            make_events_df(
                spark, make_play_event(), make_play_event(song=f"rare{i}")
            ).coalesce(1),
            f"load{i}",
        )
        if i % 2:
            assert get_load_ids("rare1") == ["load1"]
            assert (
                len(warehouse.read(get_index_table(STAGING_EVENTS)).inputFiles()) <= 8
            )
    assert len(get_load_ids("Tune")) == 50 and get_load_ids("unheard") == []
    assert warehouse.read(get_index_table(STAGING_EVENTS)).count() < 70


def test_merge_does_not_rewrite_unaffected_month_partitions(spark, warehouse):
    def make_facts_df(*dates):
        events_df = make_events_df(
            spark, *[make_play_event(ts=millis(date)) for date in dates]
        )
        return Star(events_df, make_catalog_df(spark, song())).rows(SONGPLAYS)

    def list_files():
        return set(warehouse.read(refresh.SONGPLAYS_BY_MONTH).inputFiles())

    refresh.merge_month_partitions(
        warehouse, make_facts_df("2020-11-05", "2020-12-05", "2020-12-20")
    )
    files_before = list_files()
    for _ in range(2):
        replaced_partitions = refresh.merge_month_partitions(
            warehouse, make_facts_df("2020-12-05", "2021-01-05")
        )
        assert replaced_partitions == [(2020, 12), (2021, 1)]
    assert files_before & list_files() == {
        file for file in files_before if "month=11" in file
    }
    days = [(2020, 11, 5), (2020, 12, 5), (2020, 12, 20), (2021, 1, 5)]
    merged_df = warehouse.read(refresh.SONGPLAYS_BY_MONTH)
    assert values(merged_df, "start_time") == [datetime(*day) for day in days]


def test_dimension_upserts_are_idempotent(spark, warehouse, awkward_dir):
    data = Dataset(spark, awkward_dir)
    for table, upsert, records_df in (
        (dimensions.CURRENT_USERS, dimensions.upsert_users, data.log_records),
        (dimensions.CURRENT_SONGS, dimensions.upsert_songs, data.song_records),
    ):
        first_df, second_df = (
            upsert(warehouse, select_valid_records(records_df)) for _ in range(2)
        )
        assert (set(values(first_df, "action")), set(values(second_df, "action"))) == (
            {"inserted"},
            {"kept"},
        )
        assert to_multiset(warehouse.read(table)) == to_multiset(
            first_df, *table.columns
        )


def test_incomplete_config_is_rejected(tmp_path):
    (tmp_path / "etl.toml").write_text('warehouse = "somewhere"')
    with pytest.raises(ValueError, match="log_folder"):
        EtlConfig.from_file(tmp_path / "etl.toml")
