"""Tests for model accuracy on held-out data and invariants that must hold for any input."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from playmart.functions.clock import DAY_MS, HOUR_MS
from playmart.models import listeners, queries, recommendations, sql
from playmart.plans.sql import BUILD_SONGPLAYS_SQL
from playmart.plans.star import Star
from tests.support import (
    arrow_to_multiset,
    to_multiset,
    make_catalog_df,
    make_events_df,
    make_play_event,
    run_sql,
    song,
    write_dataset,
)


def load_songplay_facts(data_dir):
    return run_sql(
        f"FROM ({BUILD_SONGPLAYS_SQL}) WHERE user_id IS NOT NULL", data_dir
    ).to_pandas()


def get_song_transitions(facts):
    """Deduplicate plays by user, session and start time, and add the next song in each session."""
    plays = facts.groupby(
        ["user_id", "session_id", "start_time"], as_index=False
    ).song_id.min()
    return plays.assign(
        following=plays.groupby(["user_id", "session_id"]).song_id.shift(-1)
    )


def compute_auc(positives, negatives):
    return np.mean(np.sign(np.subtract.outer(positives, negatives))) / 2 + 0.5


def check_recommendations(spark, data_dir):
    """Validate each user's recommendations and return hit counts for the model and the popularity baseline."""
    facts = load_songplay_facts(data_dir)
    is_holdout = facts.start_time >= facts.start_time.max() - timedelta(days=14)
    train_songs_by_user = facts[~is_holdout].groupby("user_id").song_id.agg(set)
    holdout_pairs = set(zip(facts[is_holdout].user_id, facts[is_holdout].song_id))
    listener_counts = Counter(
        song_id for played_songs in train_songs_by_user for song_id in played_songs
    )
    songs_by_popularity = sorted(
        listener_counts, key=lambda song_id: (-listener_counts[song_id], song_id)
    )
    recs_by_user = defaultdict(list)
    for row in queries.recommend_songs(spark, data_dir).orderBy("rank").collect():
        recs_by_user[row.user_id].append(row)
    assert set(recs_by_user) <= set(train_songs_by_user.index)

    popularity_hits = 0
    for user_id, played_songs in train_songs_by_user.items():
        candidates = [
            song_id for song_id in songs_by_popularity if song_id not in played_songs
        ]
        rows = recs_by_user[user_id]
        assert [row.rank for row in rows] == list(
            range(1, min(len(candidates), 10) + 1)
        )
        assert len({row.song_id for row in rows} & set(candidates)) == len(rows)
        assert all(
            np.isfinite(row.score)
            and row.hit == ((user_id, row.song_id) in holdout_pairs)
            for row in rows
        )
        assert all(row.score >= next_row.score for row, next_row in zip(rows, rows[1:]))
        popularity_hits += sum(
            (user_id, song_id) in holdout_pairs for song_id in candidates[:10]
        )
    return (
        sum(row.hit for rows in recs_by_user.values() for row in rows),
        popularity_hits,
    )


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    hits, popularity_hits = check_recommendations(spark, sample_dir)
    assert hits > 1.5 * popularity_hits


def test_recommendations_outperform_popularity_baseline_on_large_dataset(
    spark, data_root
):
    hits, popularity_hits = check_recommendations(spark, str(data_root / "sf0.1"))
    assert hits > 1.5 * popularity_hits


def test_recommendations_match_brute_force_scoring(spark, data_root):
    facts_df = (
        Star.of(spark, str(data_root / "sf0.1")).matches().where("user_id IS NOT NULL")
    )
    interactions_df = (
        facts_df.selectExpr("user_id", "song_id", "1D AS weight").distinct().cache()
    )
    user_factors_df, song_factors_df = recommendations.fit_latent_factors(
        interactions_df
    )
    actual = (
        recommendations.recommend_unplayed_songs(
            user_factors_df, song_factors_df, interactions_df, 10
        )
        .orderBy("user_id", "rank")
        .toPandas()
    )
    users, songs, interactions = (
        df.orderBy(df.columns[0]).toPandas()
        for df in (user_factors_df, song_factors_df, interactions_df)
    )
    scores = np.stack(users.taste) @ np.stack(songs.vector).T
    scores[
        users.user_id.searchsorted(interactions.user_id),
        songs.song_id.searchsorted(interactions.song_id),
    ] = -np.inf
    assert np.allclose(
        actual.score.values.reshape(-1, 10),
        -np.sort(-scores)[:, :10],
        rtol=1e-9,
        atol=1e-15,
    )


def test_recommends_all_unplayed_songs_when_few_remain(spark, tmp_path):
    play_counts = {1: 300, 2: 297, 3: 280, 4: 1}
    events = [
        make_play_event(user_id=user, song=str(i), ts=i * 1000)
        for user, n in play_counts.items()
        for i in range(n)
    ]
    events += [
        make_play_event(user_id=user, song="298", ts=20 * DAY_MS)
        for user in (2, 5, None)
    ]
    catalog = [song(title=str(i), song_id=f"S{i}") for i in range(310)]
    assert check_recommendations(spark, write_dataset(tmp_path, events, catalog)) == (
        1,
        1,
    )


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    actual = (
        queries.segment_listeners(spark, sample_dir).toPandas().sort_values("user_id")
    )
    expected = (
        run_sql(sql.LISTENING_TIME_SHARES_SQL, sample_dir)
        .to_pandas()
        .sort_values("user_id")
    )
    assert actual[expected.columns].values == pytest.approx(expected.values)
    points = actual[list(listeners.TIME_SHARES)].values
    segments = actual.segment.values
    centroids = np.array([points[segments == i].mean(axis=0) for i in range(4)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == segments) >= 0.9
    assert ((points - centroids[segments]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize("habits", [1, 3, 4])
def test_distinct_listening_patterns_get_separate_segments(spark, habits):
    hours = [0] * 50 + [6 * i for i in range(habits)]
    events_df = make_events_df(
        spark,
        *[
            make_play_event(user_id=i, ts=hour * HOUR_MS)
            for i, hour in enumerate(hours)
        ],
    )
    segments_df = listeners.segment_listeners(
        Star(events_df, make_catalog_df(spark, song())).matches()
    )
    assert (
        len(to_multiset(segments_df.drop("user_id")))
        == len(to_multiset(segments_df, "segment"))
        == habits
    )


def test_churn_model_generalizes_to_held_out_listeners(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = queries.predict_listener_churn(spark, data_dir)
    assert to_multiset(predictions_df.drop("churn_probability")) == arrow_to_multiset(
        run_sql(sql.CHURN_OUTCOMES_SQL, data_dir)
    )
    test_set = predictions_df.where("split = 'test'").toPandas()
    probabilities = test_set.churn_probability
    assert probabilities.between(0, 1).all()
    assert (
        compute_auc(
            probabilities[test_set.churned].values,
            probabilities[~test_set.churned].values,
        )
        >= 0.75
    )


def test_held_out_labels_do_not_leak_into_churn_model(spark):
    history = [make_play_event(user_id=user, ts=user * DAY_MS) for user in range(20)]
    train_return_events = [
        make_play_event(user_id=user, ts=50 * DAY_MS) for user in (9, 16, 17, 18)
    ]
    test_return_events = [
        make_play_event(user_id=user, ts=22 * DAY_MS) for user in (0, 15)
    ]
    before, after = (
        listeners.predict_churn(
            make_events_df(spark, *history, *train_return_events, *extra_events)
        )
        .toPandas()
        .sort_values("user_id")
        for extra_events in ([], test_return_events)
    )
    assert (before.churned.sum(), after.churned.sum()) == (16, 14)
    assert after.churn_probability.values == pytest.approx(
        before.churn_probability.values, abs=1e-6
    )


@pytest.mark.parametrize("user_id", [1, 5])
def test_churn_model_returns_probability_with_insufficient_training_data(
    spark, user_id
):
    plays = [
        make_play_event(user_id=user_id, ts=0),
        make_play_event(user_id=2, ts=40 * DAY_MS),
        make_play_event(user_id=None),
    ]
    (row,) = listeners.predict_churn(make_events_df(spark, *plays)).collect()
    assert row.churned and 0 < row.churn_probability < 1
