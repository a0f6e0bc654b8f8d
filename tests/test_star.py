"""Tests for the contents and physical plans of the star schema tables."""

import re
from collections import Counter
from datetime import datetime

from playmart.plans import etl
from playmart.plans.star import Star
from playmart.schema import ARTISTS, REJECTED_ROWS, SONGPLAYS, SONGS, TIME, USERS
from playmart.sources.dataset import Dataset
from playmart.sources.records import select_valid_records
from tests.support import (
    to_multiset,
    make_catalog_df,
    make_events_df,
    millis,
    get_physical_plan,
    make_play_event,
    song,
    values,
)


def make_star(spark, events=(), songs=()):
    return Star(make_events_df(spark, *events), make_catalog_df(spark, *songs))


def test_facts_include_only_plays_with_exact_catalog_match(spark):
    unmatched_events = [
        make_play_event(page="nextsong"),
        make_play_event(page=None),
        make_play_event(song="tune"),
    ]
    unmatched_events += [make_play_event(song="Tune "), make_play_event(artist=None)]
    star = make_star(
        spark,
        [make_play_event(user_id=None), *unmatched_events],
        [song(), song(artist_name=None)],
    )
    assert to_multiset(star.rows(SONGPLAYS), "user_id", "song_id") == Counter(
        [(None, "S1")]
    )


def test_facts_deduplicate_within_same_second_and_fan_out_by_song_id(spark):
    events = [
        make_play_event(ts=1000),
        make_play_event(ts=1000),
        make_play_event(ts=1999),
        make_play_event(ts=2000),
        make_play_event(ts=2000, user_agent="other"),
    ]
    star = make_star(spark, events, [song(), song(), song(song_id="S2")])
    assert values(star.rows(SONGPLAYS), "song_id") == ["S1"] * 3 + ["S2"] * 3
    for columns in (["song_id"], ["start_time", "user_agent"], SONGPLAYS.value_columns):
        assert to_multiset(star.facts(*columns)) == to_multiset(
            star.rows(SONGPLAYS), *columns
        )


def test_dimensions_keep_every_version(spark):
    events = [
        make_play_event(),
        make_play_event(level="paid", song="Unknown"),
        make_play_event(user_id=2, page="Home"),
        make_play_event(user_id=None),
    ]
    star = make_star(spark, events, [song(), song(), song(artist_location="", year=0)])
    assert to_multiset(star.rows(USERS), "user_id", "level") == Counter(
        [(1, "free"), (1, "paid")]
    )
    assert values(star.rows(ARTISTS), "location") == [None, ""]
    assert values(star.rows(SONGS), "year") == [None, 0]


def test_time_dimension_uses_iso_week_calendar_year_and_sunday_as_zero(spark):
    timestamps = [
        "2018-12-31T10:00:00.999",
        "2021-01-01T23:59:59.500",
        "2020-03-08T02:30:00",
    ]
    star = make_star(
        spark,
        [
            *[
                make_play_event(page="Home", ts=millis(timestamp))
                for timestamp in timestamps
            ],
            make_play_event(ts=None),
        ],
    )
    assert to_multiset(star.rows(TIME)) == Counter(
        [
            (datetime(2018, 12, 31, 10), 10, 31, 1, "12", 2018, "1"),
            (datetime(2021, 1, 1, 23, 59, 59), 23, 1, 53, "1", 2021, "5"),
            (datetime(2020, 3, 8, 2, 30), 2, 8, 10, "3", 2020, "0"),
        ]
    )


def test_invalid_rows_are_quarantined_intact_with_reason(spark, warehouse):
    oversized_id = "é" * 11
    events = [
        make_play_event(),
        make_play_event(session_id=None),
        make_play_event(song="Wide"),
        make_play_event(song="None", user_id=None, ts=2**62),
    ]
    star = make_star(spark, events, [song(), song(title="Wide", song_id=oversized_id)])
    stored_tables = etl.build(warehouse, star, "load")
    rejected_df = warehouse.read(REJECTED_ROWS)
    assert to_multiset(rejected_df, "table_name", "reason", "column_name") == Counter(
        [
            ("songplays", "missing_value", "session_id"),
            ("songplays", "too_wide", "song_id"),
            ("users", "missing_value", "user_id"),
            ("songs", "too_wide", "song_id"),
            ("time", "missing_value", "start_time"),
        ]
    )
    assert oversized_id in rejected_df.filter("table_name = 'songs'").first().row_json
    assert to_multiset(stored_tables[SONGPLAYS], "songplay_id", "song_id") == Counter(
        [(0, "S1")]
    )


def test_strict_build_stops_at_first_invalid_table(spark, warehouse):
    star = make_star(
        spark, [make_play_event()], [song(), song(title="B", song_id=None)]
    )
    steps = etl.build_strict(warehouse, star, "load")
    assert [step.status for step in steps] == [
        "committed",
        "committed",
        "failed",
        "skipped",
        "skipped",
    ]
    assert [warehouse.read(step.table).count() for step in steps] == [1, 1, 0, 0, 0]


def test_strict_build_commits_all_tables_when_rows_are_valid(spark, warehouse):
    steps = etl.build_strict(
        warehouse, make_star(spark, [make_play_event()], [song()]), "load"
    )
    assert {(step.status, warehouse.read(step.table).count()) for step in steps} == {
        ("committed", 1)
    }


def test_fact_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(Star.of(spark, sample_dir).rows(SONGPLAYS), "formatted")
    assert "EqualTo(page,NextSong)" in plan
    assert not re.search(r"ReadSchema:.*(first_name|registration|duration)", plan)
    assert "BroadcastHashJoin" in plan


def test_large_catalog_uses_salted_join_instead_of_broadcast(
    spark, sample_dir, no_broadcast
):
    plan = get_physical_plan(Star.of(spark, sample_dir).rows(SONGPLAYS))
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(artist#\d+, song#\d+, _salt", plan)


def test_each_record_is_parsed_once_without_python_udfs(spark, sample_dir):
    plan = get_physical_plan(
        select_valid_records(Dataset(spark, sample_dir).log_records).filter(
            "ts > 0 AND page = 'Home'"
        )
    )
    assert plan.count("from_json") == 1
    assert "Python" not in plan
