"""Shuffle and scan volume of jobs under large-data query plans. All test data is synthetic."""

import hashlib
import json
from collections import Counter
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql.functions import expr, isnull

from playmart import scratch
from playmart.models import recommendations
from playmart.operators import abbreviations, sifting
from playmart.plans import (
    dimensions,
    erasure,
    etl,
    progress,
    refresh,
    summaries,
    withdrawal,
)
from playmart.plans.star import Star
from playmart.schema import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, STAR_TABLES
from playmart.sources.dataset import Dataset
from playmart.sources.file_names import unpack_archive
from playmart.sources.files import JsonFolder
from playmart.sources.records import select_valid_records
from playmart.streaming.star import SongplayStream
from playmart.warehouse import Warehouse, layout
from tests.support import (
    to_multiset,
    changed_settings,
    log_line,
    make_play_event,
    song,
    write_dataset,
    write_delivery,
    write_files,
)
from tests.test_warehouse import NOTES

NUM_PLAYS = 20_000
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "4KB",
    "spark.sql.files.openCostInBytes": "1",
}


def make_high_entropy_string(seed):
    return hashlib.sha256(str(seed).encode()).hexdigest()


@pytest.fixture
def data(spark, tmp_path):
    """Plays of 500 songs over 200 seconds. Every 40th play references one of 100 late-arriving songs."""
    events = [
        make_play_event(
            song=make_high_entropy_string(i % 499 if i % 40 else 500 + i // 40 % 100),
            ts=i % 200 * 1000,
            session_id=i,
        )
        | {
            "user_id": i % 50,
            "location": "Here" if i % 3 else None,
            "user_agent": make_high_entropy_string(i % 7),
        }
        for i in range(NUM_PLAYS)
    ]
    songs = [
        song(title=make_high_entropy_string(i), song_id=f"S{i}", artist_id=f"A{i % 5}")
        for i in range(600)
    ]
    late_song_files = [
        {"path": f"{i}.json", "body": json.dumps(row)}
        for i, row in enumerate(songs[500:])
    ]
    with changed_settings(spark, LARGE_DATA_CONF):
        yield Dataset(
            spark,
            write_dataset(
                tmp_path, events + events[:50], songs[:500], song_files=late_song_files
            ),
        )


@pytest.fixture
def filled(spark, data):
    """A fully built warehouse whose staged rows are evenly distributed across source files `0` to `99`."""
    warehouse = Warehouse.in_scratch(spark, *etl.ALL_TABLES, slices=2)
    for table, df in ((STAGING_EVENTS, data.events), (STAGING_SONGS, data.catalog)):
        warehouse.append(
            table,
            df.withColumn("path", expr(f"string({table.identity} % 100)")),
            "first",
        )
    etl.build(warehouse, etl.star_from_staging(warehouse), "first")
    progress.mark_processed(warehouse)
    return warehouse


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage run in the block."""
    context, stages = spark.sparkContext._jsc.sc(), []

    def get_latest_stage_id():
        context.listenerBus().waitUntilEmpty()
        store = context.statusStore()
        all_stages = store.stageList(
            None, *[getattr(store, f"stageList$default${i}")() for i in range(2, 6)]
        )
        return -1 if all_stages.isEmpty() else all_stages.head().stageId()

    previous_stage_id = get_latest_stage_id()
    yield stages
    stages += [
        context.statusStore().lastStageAttempt(i)
        for i in range(previous_stage_id + 1, get_latest_stage_id() + 1)
    ]


def count_full_shuffles(stages):
    """Return the total shuffle records written as a multiple of the number of plays."""
    return sum(stage.shuffleWriteRecords() for stage in stages) / NUM_PLAYS


def assert_matches_full_build(warehouse, tables=STAR_TABLES):
    with changed_settings(warehouse.spark, dict.fromkeys(LARGE_DATA_CONF, "10MB")):
        for table in tables:
            assert to_multiset(
                warehouse.read(table), *table.value_columns
            ) == to_multiset(etl.star_from_staging(warehouse).rows(table))


def assert_songplays_sorted(warehouse):
    assert (
        layout.check_file_overlap(warehouse, SONGPLAYS).first().overlapping_files == 0
    )
    assert layout.check_sort_order(warehouse, SONGPLAYS).first().rows_out_of_order == 0


def test_dictionary_encoding_distinguishes_values_from_codes(spark, monkeypatch):
    monkeypatch.setattr(abbreviations, "_CODES", 2)
    strings = ["usual", "usual", "1", "1", "0", " 0", "", " ", None, "é" * 2000]
    df = spark.createDataFrame(
        [(a, b) for a in strings for b in strings], "a string, b string"
    )
    assert to_multiset(
        abbreviations.with_dictionary_encoding(
            df, ["a", "b"], lambda encoded_df: encoded_df.distinct()
        )
    ) == to_multiset(df.distinct())


@pytest.mark.parametrize("words", [1, 1000])
def test_subtract_is_exact_regardless_of_filter_saturation(
    spark, tmp_path, monkeypatch, no_broadcast, words
):
    monkeypatch.setattr(sifting, "_MAX_WORDS", words)
    large_df, small_df = (
        spark.range(0, end, step).selectExpr("nullif(id, 0) AS id")
        for end, step in ((900, 1), (1000, 10))
    )
    for left_df, right_df in ((large_df, small_df), (small_df, large_df)):
        assert to_multiset(
            sifting.subtract(left_df, right_df, ["id"], str(tmp_path))
        ) == to_multiset(left_df) - to_multiset(right_df)


def test_build_shuffles_plays_twice_and_assigns_contiguous_ids(spark, filled):
    warehouse = Warehouse.in_scratch(spark, slices=2)
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}), stages_run(
        spark
    ) as stages:
        facts_df = etl.build(
            warehouse, etl.star_from_staging(filled), "load", [SONGPLAYS]
        )[SONGPLAYS]
    assert count_full_shuffles(stages) < 2.3
    assert to_multiset(facts_df, "songplay_id") == Counter(
        (i,) for i in range(NUM_PLAYS - NUM_PLAYS // 40)
    )
    assert_songplays_sorted(warehouse)


def test_withdrawal_does_not_shuffle_history(spark, filled):
    paths_df = spark.range(100_000).filter("id = 1").selectExpr("string(id) AS path")
    rows_before = to_multiset(filled.read(SONGPLAYS))
    with stages_run(spark) as stages:
        withdrawal.withdraw(filled, {STAGING_EVENTS: paths_df, STAGING_SONGS: paths_df})
    assert count_full_shuffles(stages) < 1
    assert to_multiset(filled.read(SONGPLAYS)) < rows_before
    assert_matches_full_build(filled)
    assert_songplays_sorted(filled)


@pytest.mark.parametrize("file_bytes", [layout.TARGET_FILE_BYTES, 100_000])
def test_compaction_distributes_slices_across_tasks(spark, file_bytes):
    warehouse = Warehouse.in_scratch(spark, NOTES, slices=8)
    df = spark.range(NUM_PLAYS).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id", "md5(string(id)) AS text", "id % 4 AS load"
    )
    for i in range(4):
        warehouse.append(NOTES, df.filter(f"load = {i}"), f"load{i}")
    with changed_settings(spark, LARGE_DATA_CONF), stages_run(spark) as stages:
        layout.compact(warehouse, NOTES, file_bytes)
    assert min(stage.numTasks() for stage in stages if stage.outputRecords()) > 4
    file_stats = layout.check_file_overlap(warehouse, NOTES).first()
    assert file_stats.overlapping_files == 0 and file_stats.files == (
        8 if file_bytes == layout.TARGET_FILE_BYTES else 9
    )
    assert to_multiset(warehouse.read(NOTES)) == to_multiset(df, *NOTES.columns)


def test_file_stream_does_not_return_file_listings_as_task_results(spark, tmp_path):
    root = write_files(
        tmp_path / "logs",
        {f"{i % 20}/{make_high_entropy_string(i)}.json": "{}" for i in range(2000)},
    )
    writer = (
        JsonFolder(spark, root)
        .watch()
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    with stages_run(spark) as stages:
        writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert sum(stage.inputRecords() for stage in stages) == 2000
    assert sum(stage.resultSize() for stage in stages) < 2000 * 200


def test_refresh_with_many_new_songs_does_not_shuffle_history(spark, data, filled):
    with stages_run(spark) as stages:
        added = refresh.refresh(filled, {STAGING_SONGS: data.song_records}, "second")
    assert count_full_shuffles(stages) < 0.6
    assert added[SONGPLAYS].count() == NUM_PLAYS // 40
    assert_matches_full_build(filled)


def test_micro_batch_shuffles_plays_twice_and_skips_duplicates(spark, data):
    job = SongplayStream(Warehouse.in_scratch(spark, slices=2), data.catalog)
    job.apply(job.prepare(data.events.filter("session_id < 1000")), "first")
    with stages_run(spark) as stages:
        job.apply(job.prepare(data.events), "second")
    assert count_full_shuffles(stages) < 2.6
    assert to_multiset(job.result(), "session_id") == Counter(
        (i,) for i in range(NUM_PLAYS) if i % 40
    )
    assert to_multiset(job.result(), "songplay_id") == Counter(
        (i,) for i in range(NUM_PLAYS - NUM_PLAYS // 40)
    )


def test_erasure_rewrites_sorted_facts_without_shuffle(spark, filled):
    rows_before = to_multiset(
        filled.read(SONGPLAYS), "songplay_id", "start_time", "song_id"
    )
    with stages_run(spark) as stages:
        erasure.erase_inactive(filled, 0)
    assert count_full_shuffles(stages) < 0.5
    assert (
        to_multiset(filled.read(SONGPLAYS), "songplay_id", "start_time", "song_id")
        == rows_before
    )
    assert set(
        to_multiset(filled.read(SONGPLAYS), "user_id", isnull("user_agent"))
    ) == {(49, False), (None, True)}
    assert_songplays_sorted(filled)


def test_wide_table_shuffles_plays_twice(spark, data):
    star = Star(data.events, data.catalog)
    with stages_run(spark) as stages:
        wide_rows = to_multiset(dimensions.wide_songplays(star))
    assert (
        count_full_shuffles(stages) < 2.6
        and wide_rows.total() == NUM_PLAYS - NUM_PLAYS // 40
    )
    with changed_settings(spark, dict.fromkeys(LARGE_DATA_CONF, "10MB")):
        assert wide_rows == to_multiset(dimensions.wide_songplays(star))


def test_backfill_scans_existing_facts_with_more_tasks_than_slices(spark, data, filled):
    songs_df = select_valid_records(data.song_records).filter("song_id < 'S505'")
    with changed_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "8KB"}
    ), stages_run(spark) as stages:
        backfilled_df = refresh.backfill(
            filled, Star(data.events, data.catalog), songs_df, "second"
        )
    assert (
        min(
            stage.numTasks() for stage in stages if stage.inputRecords() > NUM_PLAYS / 2
        )
        > filled.slices
    )
    assert backfilled_df.count() == 25


def test_distinct_row_count_does_not_shuffle_string_values(spark, filled):
    with stages_run(spark) as stages:
        counts = summaries.table_counts(
            filled, [STAGING_EVENTS], "row_count", "distinct_rows"
        ).first()
    assert counts[2:] == (NUM_PLAYS + 50, NUM_PLAYS)
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 25 * NUM_PLAYS


def test_fit_latent_factors_limits_shuffle_and_gives_identical_songs_equal_factors(
    spark,
):
    pairs_df = spark.range(NUM_PLAYS).selectExpr(
        "id DIV 100 AS user_id", "string(id % 100) AS song_id"
    )
    interactions_df = scratch.materialize(
        pairs_df.selectExpr("*", "2 + sin(hash(user_id, song_id % 25)) AS weight")
    )
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "64"}), stages_run(
        spark
    ) as stages:
        _, song_factors_df = recommendations.fit_latent_factors(interactions_df)
    assert count_full_shuffles(stages) < 2
    assert len({tuple(row.vector) for row in song_factors_df.collect()}) == 25


def test_resumed_run_distributes_song_files_across_enough_tasks(spark, tmp_path):
    num_files = 1100 * spark.sparkContext.defaultParallelism
    config = write_delivery(
        tmp_path, [log_line(make_play_event())], [song()] * num_files
    )

    def interrupt(table):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        etl.run(spark, config, "load", on_stored=interrupt)
    with stages_run(spark) as stages:
        warehouse = etl.run(spark, config, "load")
    assert (
        warehouse.read(STAGING_SONGS).count(),
        warehouse.read(SONGPLAYS).count(),
    ) == (num_files, 1)
    # On average, a task reads half of its 1,000-file limit.
    assert (
        max(stage.numTasks() for stage in stages if stage.inputRecords() == num_files)
        >= 2 * num_files / 1000
    )


def test_large_single_row_group_archive_is_unpacked_in_parallel(spark, tmp_path):
    files = [
        {"path": f"{i}.json", "body": make_high_entropy_string(i)} for i in range(400)
    ]
    archive = Dataset(spark, write_dataset(tmp_path, log_files=files)).log_files
    with changed_settings(spark, LARGE_DATA_CONF), stages_run(spark) as stages:
        unpack_archive(archive, str(tmp_path / "logs"))
    assert {path.name: path.read_text() for path in (tmp_path / "logs").iterdir()} == {
        file["path"]: file["body"] for file in files
    }
    task_counts = [
        stage.numTasks() for stage in stages if stage.shuffleReadRecords() == len(files)
    ]
    assert 2 * max(task_counts, default=1) >= spark.sparkContext.defaultParallelism
