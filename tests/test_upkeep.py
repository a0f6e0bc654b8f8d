"""Tests for compaction, file withdrawal, record repair and PII erasure. The invalid records are synthetic."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from playmart.functions.clock import DAY_MS
from playmart.plans import (
    erasure,
    etl,
    progress,
    refresh,
    repairs,
    summaries,
    withdrawal,
)
from playmart.schema import (
    CORE_TABLES,
    LOAD_ERRORS,
    REJECTED_ROWS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    USERS,
)
from playmart.sources.dataset import REPAIRS_DDL
from playmart.sources.files import extract_archived_records
from playmart.sources.records import parse_events, parse_songs
from playmart.warehouse import Warehouse, catalog, intake, layout
from tests.support import (
    FIELD_MAP,
    make_archive_df,
    to_multiset,
    local_path,
    log_line,
    make_play_event,
    song,
    values,
)
from tests.test_warehouse import NOTES, reopen_with_fresh_catalog, notes


class InterruptingWarehouse(Warehouse):
    """Warehouse that raises InterruptedError once, just before rewriting the ``stop_before`` table."""

    stop_before = None

    def rewrite(self, table, df, tasks=None):
        if table == self.stop_before:
            self.stop_before = None
            raise InterruptedError
        super().rewrite(table, df, tasks)


@pytest.fixture
def warehouse(spark, tmp_path):
    return InterruptingWarehouse(spark, str(tmp_path / "warehouse"), slices=3)


def delivery(spark, log_files, song_files):
    def make_records_df(lines_by_path):
        rows = [
            {"path": path, "body": "\n".join(lines)}
            for path, lines in lines_by_path.items()
        ]
        return extract_archived_records(make_archive_df(spark, *rows))

    song_files = {path: [json.dumps(row)] for path, row in song_files.items()}
    return {
        STAGING_EVENTS: parse_events(make_records_df(log_files), FIELD_MAP),
        STAGING_SONGS: parse_songs(make_records_df(song_files)),
    }


def read_stored_text(warehouse):
    files = local_path(warehouse.location).rglob("*.parquet")
    return "".join(str(pq.ParquetFile(path).read().to_pylist()) for path in files)


def test_compaction_sorts_rows_merges_files_and_preserves_load_ids(spark, warehouse):
    warehouse.create(NOTES)
    for i in range(4):
        warehouse.append(NOTES, notes(spark, *range(i, 400, 4), *[0] * 50), f"load{i}")
    assert layout.check_file_overlap(warehouse, NOTES).first()[1:] == (600, 12, 12)
    [report] = summaries.audit_layout_change(
        warehouse, [NOTES], lambda: layout.compact(warehouse, NOTES, 4000)
    ).collect()
    assert (
        report[:4] == ("notes", 600, 600, 12)
        and 3 < report.files_after < 12
        and not any(report[5:])
    )
    reopened_warehouse = reopen_with_fresh_catalog(warehouse)
    reopened_warehouse.create(NOTES)
    reopened_warehouse.append(NOTES, notes(spark, -1), "load0")
    layout.compact(reopened_warehouse, NOTES, file_bytes=1)
    layout_stats = layout.check_file_overlap(reopened_warehouse, NOTES).first()
    assert layout_stats.rows == 600 and layout_stats.files <= report.files_after


def test_layout_audit_detects_changed_rows(spark, warehouse):
    warehouse.create(NOTES)
    warehouse.append(NOTES, notes(spark, 1, 2, 2), "load")
    audit_df = summaries.audit_layout_change(
        warehouse, [NOTES], lambda: warehouse.rewrite(NOTES, notes(spark, 1, 2, 3))
    )
    assert audit_df.first().changed_rows == 2


def test_resumed_withdrawal_matches_rebuild_from_remaining_files_and_preserves_ids(
    spark, warehouse
):
    log_files = {
        "good": [log_line(make_play_event()), log_line(make_play_event(song="Other"))],
        "_bad": [
            log_line(make_play_event()),
            log_line(make_play_event(user_id=2, ts=0)),
            "{",
        ],
    }
    song_files = {
        "_bad": song(),
        "wrong": song(title="Other", song_id="S2", artist_id="A2"),
    }
    refresh.refresh(warehouse, delivery(spark, log_files, song_files), "load")
    rows_before = {table: to_multiset(warehouse.read(table)) for table in CORE_TABLES}
    files_to_withdraw = {
        STAGING_EVENTS: make_archive_df(spark, {"path": "_bad"}),
        STAGING_SONGS: make_archive_df(spark, {"path": "wrong"}),
    }
    warehouse.stop_before = STAGING_SONGS
    with pytest.raises(InterruptedError):
        withdrawal.withdraw(warehouse, files_to_withdraw)
    withdrawal.withdraw(warehouse, files_to_withdraw)

    assert to_multiset(warehouse.read(SONGPLAYS), "user_id", "song_id") == Counter(
        [(1, "S1")]
    )
    assert all(
        to_multiset(warehouse.read(table)) < rows for table, rows in rows_before.items()
    )
    for table in STAR_TABLES:
        assert to_multiset(warehouse.read(table), *table.value_columns) == to_multiset(
            etl.star_from_staging(warehouse).rows(table)
        )
    assert warehouse.read(LOAD_ERRORS).isEmpty() and not progress.get_pending_loads(
        warehouse, STAGING_EVENTS
    )


def test_resumed_repair_is_staged_once_and_propagates_to_star_schema(spark, warehouse):
    warehouse.create(*etl.ALL_TABLES)
    intake.append_validated_rows(
        warehouse,
        delivery(
            spark, {"log": [log_line(make_play_event()), "{", "{"]}, {"song": song()}
        ),
        "load",
    )
    repair_attempts = [
        (2, None),
        (2, log_line(make_play_event(user_id=7))),
        (2, log_line(make_play_event(user_id=8))),
    ]
    repair_attempts += [(1, "{}"), (3, " "), (3, '{"ts": "x"}')]
    repairs_df = spark.createDataFrame(
        [
            (repair_id, "log", "log", *attempt)
            for repair_id, attempt in enumerate(repair_attempts)
        ],
        REPAIRS_DDL,
    )
    warehouse.stop_before = LOAD_ERRORS
    with pytest.raises(InterruptedError):
        repairs.reload_repaired(warehouse, repairs_df, FIELD_MAP, "first")
    repairs.reload_repaired(
        warehouse, repairs_df.filter("repair_id <> 1"), FIELD_MAP, "second"
    )

    load_errors = to_multiset(
        warehouse.read(LOAD_ERRORS, notes=True),
        "record_no",
        "closed",
        "repair_id",
        "reason",
    )
    assert load_errors == Counter([(2, True, 1, None), (3, False, 5, "bad_type")])
    assert to_multiset(
        warehouse.read(STAGING_EVENTS), "staging_event_id", "user_id"
    ) == Counter([(0, 1), (1, 7)])
    assert values(refresh.refresh(warehouse, {}, "third")[USERS], "user_id") == [1, 7]


def test_erasure_purges_pii_from_files_or_reports_remaining_folders(
    spark, warehouse, monkeypatch
):
    inactive_user = {
        "user_id": 5,
        "ts": 0,
        "first_name": "Secret",
        "location": 'a "Secret", place',
    }
    variants = ({}, {"user_agent": "Secret"}, {"session_id": None}, {"status": "x"})
    log_lines = [
        log_line(make_play_event(**inactive_user, **overrides))
        for overrides in variants
    ]
    log_lines += [
        log_lines[0][:-4],
        *map(
            log_line,
            [
                make_play_event(ts=1),
                make_play_event(user_id=2, ts=DAY_MS + 1),
                make_play_event(user_id=3, ts=None),
            ],
        ),
    ]
    refresh.refresh(
        warehouse, delivery(spark, {"log": log_lines}, {"song": song()}), "load"
    )
    warehouse.stop_before = STAGING_EVENTS
    with pytest.raises(InterruptedError):
        erasure.erase_inactive(warehouse, 1)
    assert to_multiset(
        erasure.erase_inactive(warehouse, 1), "user_id", "event_rows"
    ) == Counter([(5, 3)])
    assert erasure.erase_inactive(warehouse, 1).isEmpty()

    assert values(warehouse.read(SONGPLAYS), "user_id") == [None, None, 1, 2]
    assert values(warehouse.read(USERS), "user_id") == [1, 2, 3]
    assert (
        warehouse.read(LOAD_ERRORS).count(),
        warehouse.read(REJECTED_ROWS).count(),
    ) == (2, 3)
    with monkeypatch.context() as other_process_patch:
        other_process_patch.setattr(catalog, "_own_folders", set())
        assert warehouse.sweep(*erasure.ERASED_TABLES) and "Secret" in read_stored_text(
            warehouse
        )
    assert not warehouse.sweep(
        *erasure.ERASED_TABLES
    ) and "Secret" not in read_stored_text(warehouse)
