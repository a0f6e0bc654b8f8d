"""Compare sketch-based reports with exact values."""

from collections import defaultdict

import pytest

from playmart.reports import estimates, queries, sql
from tests.support import run_sql


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, empty_dir):
    return {
        "large": str(data_root / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def test_approx_artist_listeners_are_within_tolerance(spark, data_dir):
    exact = run_sql(sql.EXACT_ARTIST_LISTENERS_SQL, data_dir).to_pylist()
    actual = queries.approx_artist_listeners(spark, data_dir).collect()
    assert len(actual) == len(exact)
    assert {(row.artist_id, row.period): row.listeners for row in actual} == {
        (row["artist_id"], row["period"]): pytest.approx(
            row["listeners"], rel=0.05, abs=1
        )
        for row in exact
    }


def test_session_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    lengths_by_tier = defaultdict(list)
    for row in run_sql(sql.EXACT_SESSION_LENGTHS_SQL, data_dir).to_pylist():
        lengths_by_tier[row["tier"]].append(row["length_ms"])
    actual = queries.approx_session_quantiles(spark, data_dir).collect()
    expected = [
        (tier, percentile)
        for tier in sorted(lengths_by_tier)
        for percentile in (25, 50, 75, 90, 99)
    ]
    assert sorted(row[:2] for row in actual) == expected
    for tier, percentile, num_sessions, length in actual:
        assert (
            num_sessions == len(lengths_by_tier[tier])
            and length in lengths_by_tier[tier]
        )
        assert (
            sum(other < length for other in lengths_by_tier[tier])
            <= (percentile + 0.5) / 100 * num_sessions
        )
        assert (
            sum(other <= length for other in lengths_by_tier[tier])
            >= (percentile - 0.5) / 100 * num_sessions
        )


def test_heavy_hitters_include_all_frequent_songs_and_exclude_rare_songs(
    spark, data_dir
):
    actual = {
        row[:3]: row for row in queries.approx_heavy_songs(spark, data_dir).collect()
    }
    for exact in run_sql(sql.EXACT_MONTHLY_SONG_PLAYS_SQL, data_dir).to_pylist():
        row = actual.pop((exact["month_start"], exact["artist"], exact["song"]), None)
        share = exact["plays"] / exact["month_plays"]
        assert share >= 0.001 if row else share < 0.002
        if row:
            assert row.month_plays == exact["month_plays"]
            assert abs(row.plays - exact["plays"]) <= 0.001 * row.month_plays
    assert not actual


def test_heavy_hitters_are_found_when_cardinality_far_exceeds_sketch_capacity(spark):
    title_expr = "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1100 = 1 THEN 'light' ELSE string(id) END AS song"
    events_df = spark.range(1_000_000).selectExpr(
        "'NextSong' AS page", "id AS ts", "'Ann' AS artist", title_expr
    )
    (row,) = estimates.find_heavy_hitter_songs(events_df).collect()
    assert (row.song, row.plays) == ("heavy", pytest.approx(2000, abs=1000))
