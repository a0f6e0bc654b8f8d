"""Tests for how streaming jobs handle failures, out-of-order arrival and late events."""

import json
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from playmart.functions.clock import DAY_MS, MINUTE_MS
from playmart.schema import LOAD_ERRORS
from playmart.sources.dataset import Dataset
from playmart.sources.files import JsonFolder
from playmart.streaming import sql
from playmart.streaming.activity import HourlyActivity, ListeningVisits, TrendingSongs
from playmart.streaming.job import both_feeds
from playmart.streaming.loading import TIMELY_EVENTS, LateEventRouter, LogLoader
from playmart.streaming.star import (
    LISTENERS,
    PlaySongJoinStream,
    SongplayStream,
    UserStream,
)
from playmart.warehouse import Warehouse
from tests.support import (
    FIELD_MAP,
    EDGE_CASE_FILES,
    make_archive_df,
    arrow_to_multiset,
    to_multiset,
    make_catalog_df,
    make_events_df,
    log_line,
    make_play_event,
    run_sql,
    song,
    values,
    write_files,
)


class FailingWarehouse(Warehouse):
    """Warehouse that fails once after the first table is committed or replaced, if ``fail_next`` is set."""

    fail_next = False

    def commit(self, *pending_writes):
        for pending_write in pending_writes:
            super().commit(pending_write)
            self._fail_if_told()

    def replace(self, table, df):
        super().replace(table, df)
        self._fail_if_told()

    def _fail_if_told(self):
        if self.fail_next:
            self.fail_next = False
            raise OSError("lost the connection")


@pytest.fixture
def warehouse(spark, tmp_path):
    return FailingWarehouse(spark, str(tmp_path / "warehouse"))


def run_available_batches(job, stream_df, tmp_path, fail_first=False):
    checkpoint_dir = str(tmp_path / "checkpoint")
    if fail_first:
        job.warehouse.fail_next = True
        with pytest.raises(StreamingQueryException, match="lost the connection"):
            job.start(stream_df, checkpoint_dir).awaitTermination()
    job.start(stream_df, checkpoint_dir).awaitTermination()


def deliver_events(job, events_df, tmp_path, fail_first=False):
    source_dir = str(tmp_path / "feed")
    events_df.write.mode("append").parquet(source_dir)
    run_available_batches(job, job.watch(source_dir), tmp_path, fail_first)


JOBS = {
    "songplays": (
        lambda warehouse, dataset: SongplayStream(warehouse, dataset.catalog),
        sql.STREAM_SONGPLAYS_SQL,
    ),
    "users": (lambda warehouse, _: UserStream(warehouse), sql.STREAM_USERS_UPSERT_SQL),
    "hours": (
        lambda warehouse, _: HourlyActivity(warehouse),
        sql.STREAM_HOURLY_ACTIVITY_SQL,
    ),
    "trends": (
        lambda warehouse, _: TrendingSongs(warehouse),
        sql.STREAM_TRENDING_SONGS_SQL,
    ),
    "visits": (
        lambda warehouse, _: ListeningVisits(warehouse),
        sql.STREAM_LISTENING_VISITS_SQL,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_arrival_order_and_mid_batch_failure(
    spark, warehouse, awkward_dir, tmp_path, name
):
    make_job, reference_sql = JOBS[name]
    dataset = Dataset(spark, awkward_dir)
    job = make_job(warehouse, dataset)
    for bucket in range(3):
        deliver_events(
            job,
            dataset.events.filter(f"pmod(hash(staging_event_id), 3) = {bucket}"),
            tmp_path,
            bucket == 1,
        )
    expected = run_sql(reference_sql, awkward_dir)
    assert to_multiset(job.result(), *expected.column_names) == arrow_to_multiset(
        expected
    )


def test_events_are_routed_exactly_once_despite_failure(
    spark, warehouse, awkward_dir, tmp_path
):
    events_df = Dataset(spark, awkward_dir).events
    job = LateEventRouter(warehouse)
    in_first_batch = col("staging_event_id") < 100_000
    deliver_events(job, events_df.filter(in_first_batch), tmp_path)
    deliver_events(job, events_df.filter(~in_first_batch), tmp_path, fail_first=True)
    expected = run_sql(sql.STREAM_LATE_EVENT_ROUTING_SQL, awkward_dir)
    assert to_multiset(job.result(), *expected.column_names) == arrow_to_multiset(
        expected
    )
    assert to_multiset(job.result(), *events_df.columns) + to_multiset(
        warehouse.read(TIMELY_EVENTS)
    ) == to_multiset(events_df)


def test_router_rejects_out_of_order_event_ids(spark, warehouse, tmp_path):
    job = LateEventRouter(warehouse)
    deliver_events(
        job, make_events_df(spark, make_play_event(staging_event_id=5)), tmp_path
    )
    with pytest.raises(StreamingQueryException, match="out of order"):
        deliver_events(
            job, make_events_df(spark, make_play_event(staging_event_id=4)), tmp_path
        )


def test_late_event_merges_adjacent_visits(spark, warehouse, tmp_path):
    job = ListeningVisits(warehouse)
    hour_ms = 60 * MINUTE_MS
    deliver_events(
        job,
        make_events_df(
            spark,
            make_play_event(ts=0),
            make_play_event(ts=hour_ms),
            make_play_event(ts=90 * MINUTE_MS + 1),
        ),
        tmp_path,
    )
    assert job.result().count() == 3
    deliver_events(
        job,
        make_events_df(
            spark, make_play_event(ts=hour_ms // 2, page="Home"), make_play_event(ts=0)
        ),
        tmp_path,
    )
    expected = [(hour_ms, 3, 2), (90 * MINUTE_MS + 1, 1, 1)]
    assert to_multiset(job.result(), "end_ts", "events", "plays") == Counter(expected)


def test_files_scanned_for_late_event_stay_bounded_as_history_grows(
    spark, warehouse, monkeypatch
):
    job = ListeningVisits(warehouse)
    original_read = warehouse.read
    file_counts = []

    def apply_batch(load_id, *timestamps):
        job.apply(
            job.prepare(
                make_events_df(
                    spark, *[make_play_event(ts=ts) for ts in timestamps]
                ).coalesce(1)
            ),
            load_id,
        )

    def read_and_count_files(table, where=None):
        file_counts.append(
            len(to_multiset(original_read(table, where), input_file_name()))
        )
        return original_read(table, where)

    for i in range(5):
        apply_batch(
            f"days{i}", *[day * DAY_MS - 1 for day in range(10 * i + 1, 10 * i + 11)]
        )
    monkeypatch.setattr(warehouse, "read", read_and_count_files)
    apply_batch("late", DAY_MS + 1)
    assert max(file_counts) <= 2 and len(original_read(job.tables[1]).inputFiles()) > 50
    assert to_multiset(job.result(), "events") == Counter({(1,): 49, (2,): 1})


def test_upsert_keeps_one_row_per_user_and_rewrites_only_affected_shards(
    spark, warehouse, tmp_path
):
    job = UserStream(warehouse)
    query = f"SELECT level, first_ts, last_ts FROM {warehouse.name_of(LISTENERS)}"
    deliver_events(
        job,
        make_events_df(
            spark, *[make_play_event(user_id=i, ts=50, level="paid") for i in range(40)]
        ),
        tmp_path,
    )
    assert to_multiset(spark.sql(query)) == Counter({("paid", 50, 50): 40})
    files_before = set(warehouse.read(LISTENERS).inputFiles())
    deliver_events(
        job,
        make_events_df(
            spark, make_play_event(ts=10, level="free", staging_event_id=99)
        ),
        tmp_path,
    )
    assert to_multiset(spark.sql(query)) == Counter(
        {("paid", 50, 50): 39, ("paid", 10, 50): 1}
    )
    assert len(files_before - set(warehouse.read(LISTENERS).inputFiles())) == 1


@pytest.mark.parametrize("whole_file_bytes", [1, 1000])
def test_stream_loads_files_with_any_name_and_encoding(
    spark, warehouse, tmp_path, whole_file_bytes
):
    folder = JsonFolder(
        spark, write_files(tmp_path / "logs", EDGE_CASE_FILES), whole_file_bytes
    )
    job = LogLoader(warehouse, folder, FIELD_MAP)
    run_available_batches(job, folder.watch(), tmp_path)
    assert to_multiset(job.result(), "path", "ts") == Counter(
        (path, ts) for path in EDGE_CASE_FILES for ts in (1, 2)
    )


def test_each_log_file_is_loaded_once(spark, warehouse, tmp_path):
    # The second record is intentionally truncated.
    body = f'{log_line(make_play_event(), indent=2)}\n{{"torn'
    root = write_files(tmp_path / "logs", {"2021/01/a.json": body})
    folder = JsonFolder(spark, root, whole_file_bytes=1000)
    job = LogLoader(warehouse, folder, FIELD_MAP)
    run_available_batches(job, folder.watch(), tmp_path)
    write_files(
        tmp_path / "logs",
        {"2021/02/_same.json": body, "2021/02/large.json": body + "\n" * 1000},
    )
    run_available_batches(
        job, folder.watch(max_files_per_batch=1), tmp_path, fail_first=True
    )
    run_available_batches(job, folder.watch(), tmp_path)
    paths = ["2021/01/a.json", "2021/02/_same.json", "2021/02/large.json"]
    assert values(job.result(), "path") == paths
    assert to_multiset(warehouse.read(LOAD_ERRORS), "path", "record_no") == Counter(
        (path, 2) for path in paths
    )


def test_play_is_buffered_and_joined_to_each_late_arriving_song(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("playmart.streaming.star.CATALOG_LOADS", 1)
    job = PlaySongJoinStream(warehouse, make_catalog_df(spark), FIELD_MAP)

    def apply_batch(day, events=(), songs=()):
        file_metadata = {"path": f"{day}.json", "arrived_at": datetime(2021, 1, day)}
        archive_dfs = [
            make_archive_df(spark, {**file_metadata, "body": "\n".join(lines)})
            for lines in (map(log_line, events), map(json.dumps, songs))
        ]
        job.apply(both_feeds(*archive_dfs), f"day{day}")
        return to_multiset(job.result(), "song_id", F.day("ready_at"))

    assert apply_batch(1, events=[make_play_event()]) == Counter()
    assert apply_batch(2, songs=[song()]) == Counter([("S1", 2)])
    for _ in range(2):
        assert apply_batch(
            3, [make_play_event()], [song(), song(song_id="S2")]
        ) == Counter([("S1", 2), ("S2", 3)])
