"""Tests for matching results and hot-key code paths not covered by the reference SQL comparison."""

import random
from collections import Counter

import pytest

from playmart.matching import duration, queries, recovery, sql
from playmart.sources.dataset import Dataset
from tests.support import (
    arrow_to_multiset,
    to_multiset,
    make_catalog_df,
    edit_distance,
    make_events_df,
    make_play_event,
    run_sql,
    song,
    write_dataset,
)


def test_fuzzy_matches_equal_brute_force_catalog_search(spark, awkward_dir):
    songs = Dataset(spark, awkward_dir).catalog.select(
        "staging_song_id", "song_id", "artist_name", "title"
    )
    songs = songs.dropna().collect()
    expected = []
    for unmatched in run_sql(sql.UNMATCHED_PLAYS_SQL, awkward_dir).to_pylist():
        if unmatched["reason"] != "missing_name":
            match_key = (unmatched["artist"], unmatched["song"])
            distance, best_match = min(
                (sum(map(edit_distance, match_key, row[2:])), row) for row in songs
            )
            if distance <= 2:
                expected.append(
                    (*match_key, *best_match[1:], distance, unmatched["plays"])
                )
    assert len(expected) > 10
    assert to_multiset(queries.match_plays_fuzzy(spark, awkward_dir)) == Counter(
        expected
    )


def test_matching_normalizes_case_whitespace_and_unicode_form_but_not_accents(spark):
    matched_titles = ["CAFÉ BLEU", " café  bleu\n", "Café\u0085Bleu"]
    excluded_titles = ["Café Bleu", "Cafe Bleu", "CaféBleu", "Café​Bleu", "Café Bleu!"]
    events_df = make_events_df(
        spark,
        *[make_play_event(song=title) for title in matched_titles + excluded_titles],
    )
    matches_df = recovery.match_normalized(
        events_df, make_catalog_df(spark, song(title="Café Bleu"))
    )
    assert to_multiset(matches_df, "song") == Counter(
        (title,) for title in matched_titles
    )


@pytest.mark.parametrize("max_listed", [1, 32])
def test_match_by_duration_is_exact_for_title_with_many_versions(
    spark, tmp_path, max_listed
):
    rng = random.Random(9)

    def make_random_duration():
        return None if rng.random() < 0.1 else rng.randrange(-8, 400) / 4

    titles = ["Tune"] * 20 + ["Other"]
    events = [
        make_play_event(song=rng.choice(titles), length=make_random_duration())
        for _ in range(400)
    ]
    songs = [
        song(
            title=rng.choice(titles),
            song_id=f"S{i % 70}",
            duration=make_random_duration(),
        )
        for i in range(120)
    ]
    data = Dataset(spark, write_dataset(tmp_path, events, songs))
    expected = run_sql(sql.MATCH_PLAYS_BY_DURATION_SQL, tmp_path)
    assert to_multiset(
        duration.match_by_duration(data.events, data.catalog, max_listed)
    ) == arrow_to_multiset(expected)
