"""Tests for reports and audits on small datasets with hand-calculated expected results."""

from collections import Counter
from datetime import date, datetime

from playmart.audits import queries as audits
from playmart.functions.clock import DAY_MS
from playmart.reports import queries as reports
from tests.support import (
    to_multiset,
    log_line,
    millis,
    make_play_event,
    song,
    write_dataset,
)


def test_heavy_listener_skews_pooled_payouts_but_not_per_listener_payouts(
    spark, tmp_path
):
    heavy_user_events = [make_play_event(level="paid", ts=i * 1000) for i in range(9)]
    light_user_events = [make_play_event(level="paid", ts=0, user_id=2, artist="Bo")]
    unpaid_events = [
        make_play_event(ts=0, user_id=3),
        make_play_event(level="paid", ts=0, user_id=None),
    ]
    catalog = [song(), song(artist_name="Bo", artist_id="A2", song_id="S2")]
    payouts_df = reports.artist_payouts(
        spark,
        write_dataset(
            tmp_path, heavy_user_events + light_user_events + unpaid_events, catalog
        ),
    )
    expected = [("A1", 1_800_000, 1_000_000), ("A2", 200_000, 1_000_000)]
    assert to_multiset(
        payouts_df, "artist_id", "pooled_micros", "per_listener_micros"
    ) == Counter(expected)


def test_paid_subscriber_count_carries_over_weeks_and_years(spark, tmp_path):
    monday_ms = millis("2020-12-21")
    level_history = [
        (1, 0, "paid"),
        (2, 0, "free"),
        (2, 6, "paid"),
        (2, 8, "paid"),
        (1, 14, "free"),
        (3, 9, "free"),
    ]
    events = [
        make_play_event(user_id=user_id, ts=monday_ms + day * DAY_MS, level=level)
        for user_id, day, level in level_history
    ]
    expected = [(date(2020, 12, 21), 1, 1, 0, 2), (date(2021, 1, 4), 0, 0, 1, 1)]
    assert to_multiset(
        reports.subscription_changes(spark, write_dataset(tmp_path, events))
    ) == Counter(expected)


def test_funnel_counts_step_only_if_strictly_after_previous_step(spark, tmp_path):
    steps = [{}, {"page": "Upgrade"}, {"page": "Submit Upgrade"}, {"level": "paid"}]
    timestamps_by_user = {
        1: [0, 1000, 4000, 4500],
        2: [0, 3000, 3000, 9000],
        3: [5000, 1000],
        4: [0],
    }
    events = [
        make_play_event(user_id=user_id, ts=ts, **step)
        for user_id, timestamps in timestamps_by_user.items()
        for ts, step in zip(timestamps, steps)
    ]
    expected = [
        (1, 4, None, None),
        (2, 2, 0.5, 2.0),
        (3, 1, 0.5, 3.0),
        (4, 1, 1.0, 0.5),
    ]
    assert to_multiset(
        reports.upgrade_funnel(spark, write_dataset(tmp_path, events)).drop("step")
    ) == Counter(expected)


def test_weekly_chart_looks_back_exactly_one_week_across_year_boundary(spark, tmp_path):
    plays = [
        ("2020-12-28", "A"),
        ("2021-01-03", "B"),
        ("2021-01-04", "B"),
        ("2021-01-18", "A"),
        ("2021-01-19", "A"),
    ]
    events = [make_play_event(ts=millis(day), song=title) for day, title in plays]
    chart_df = reports.weekly_song_chart(
        spark, write_dataset(tmp_path, events, [song(title=x, song_id=x) for x in "AB"])
    )
    expected = [
        (date(2020, 12, 28), 1, "A", 1, None, 1),
        (date(2020, 12, 28), 2, "B", 1, None, 1),
    ]
    expected += [
        (date(2021, 1, 4), 1, "B", 1, 2, 2),
        (date(2021, 1, 18), 1, "A", 2, None, 2),
    ]
    assert to_multiset(chart_df) == Counter(expected)


def test_audience_cube_distinguishes_null_values_from_totals(spark, tmp_path):
    events = [
        make_play_event(gender="F"),
        make_play_event(gender="F", level="paid"),
        make_play_event(user_id=None),
    ]
    cube_rows = to_multiset(
        reports.audience_cube(
            spark, write_dataset(tmp_path, events, [song(year=1999), song(year=0)])
        )
    )
    gender_subtotals = [(5, None, "F", None, 2, 1), (5, None, None, None, 1, 0)]
    assert (
        Counter(
            [
                *gender_subtotals,
                (6, None, None, 1990, 3, 1),
                (7, None, None, None, 3, 1),
            ]
        )
        < cube_rows
    )
    assert cube_rows.total() == 2 * (3 + 2 + 2 + 1)


def test_retention_counts_user_returning_after_inactive_week(spark, tmp_path):
    active_days = [
        (1, "2020-12-21"),
        (1, "2021-01-04"),
        (1, "2021-01-10"),
        (2, "2020-12-27"),
        (3, "2020-12-28"),
    ]
    events = [
        make_play_event(user_id=user_id, ts=millis(day)) for user_id, day in active_days
    ]
    expected = [
        (date(2020, 12, 21), 0, 2, 2, 1),
        (date(2020, 12, 21), 2, 2, 1, 0.5),
        (date(2020, 12, 28), 0, 1, 1, 1),
    ]
    assert to_multiset(
        reports.retention_cohorts(spark, write_dataset(tmp_path, events))
    ) == Counter(expected)


def test_device_is_parsed_from_first_user_agent_parentheses_without_version(
    spark, tmp_path
):
    # These user agents are synthetic.
    user_agents = [
        '"App/5 (Phone; Some OS 7_5) Kit (a; b)"',
        "App (Phone;Some OS 8; x)",
        "App (TV)",
        "App",
        None,
    ]
    data_dir = write_dataset(
        tmp_path,
        [make_play_event(user_agent=user_agent) for user_agent in user_agents],
        [song()],
    )
    expected = [("Phone", "Some OS", 2), ("TV", None, 1), (None, None, 2)]
    assert to_multiset(
        reports.plays_by_device(spark, data_dir), "device", "system", "plays"
    ) == Counter(expected)


def test_duplicate_file_delivery_reports_no_new_records(spark, tmp_path):
    body = "\n".join(
        map(log_line, [make_play_event(), make_play_event(ts=1), make_play_event(ts=1)])
    )
    file_contents = {"z": body, "a": body, "empty": "", "also empty": ""}
    files = [
        {"path": path, "arrived_at": datetime(2021, 1, day), "body": text}
        for day, (path, text) in enumerate(file_contents.items(), 1)
    ]
    audit_df = audits.audit_repeated_deliveries(
        spark, write_dataset(tmp_path, [make_play_event()], log_files=files)
    )
    expected = [("z", None, 3, 1, 0, 1), ("a", "z", 3, 1, 2, 0)]
    expected += [(path, None, 0, 0, 0, 0) for path in ("empty", "also empty")]
    assert to_multiset(audit_df.drop("arrived_at")) == Counter(expected)


def test_dimension_audit_treats_null_and_non_null_values_as_conflicting(
    spark, tmp_path
):
    events = [
        make_play_event(),
        make_play_event(level="paid"),
        make_play_event(user_id=2),
        make_play_event(user_id=2, gender="F"),
    ]
    audit_df = audits.audit_dimension_conflicts(
        spark, write_dataset(tmp_path, events, [song(), song()])
    )
    expected = [("users", "level", 2, 1), ("users", "gender", 2, 1)]
    assert to_multiset(audit_df.filter("conflicting_keys > 0")) == Counter(expected)
