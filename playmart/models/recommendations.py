"""Song recommendations from a low-rank model of who played what (Cremonesi et al., 2010).

Every list is the model's exact top, yet few songs are scored. A score is at most the length of the
listener's taste times that of the song's vector, and most songs have short vectors (Teflioudi et al.,
2015). So songs are put in tiers by length. The first tiers give each listener a score to beat, and
then exactly the tiers that could beat it are scored.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    log2,
    size,
    sqrt,
    try_divide,
)

from playmart import scratch
from playmart.functions.clock import DAY_MS, epoch_millis
from playmart.operators.factorization import dot, factors
from playmart.operators.joins import lookup
from playmart.operators.ranking import top_per_key
from playmart.operators.sizing import repartition_if_small

LATENT_DIMENSIONS = 16

_LISTENER_SONG_KEY = ["user_id", "song_id"]
_PASSES = 2
_TIERS_PER_HALVING = 8
_MAX_TIER = 255
# More unheard songs in the first look give a higher score to beat. This changes no list.
_INITIAL_CANDIDATES = 50
_ROUNDING_FACTOR = 1 - 1e-9


def backtest(facts: DataFrame, limit: int = 10, holdout_days: int = 14) -> DataFrame:
    """Recommend from the facts before the last `holdout_days`; `hit` tells what was then played."""
    ts = epoch_millis("start_time").alias("ts")
    plays = scratch.materialize(
        facts.filter("user_id IS NOT NULL").select(*_LISTENER_SONG_KEY, ts)
    )
    cutoff = (plays.agg(F.max("ts")).first()[0] or 0) - holdout_days * DAY_MS
    later = (
        plays.filter(f"ts >= {cutoff}")
        .selectExpr(*_LISTENER_SONG_KEY, "true AS hit")
        .distinct()
    )
    lists = recommend(plays.filter(f"ts < {cutoff}"), limit)
    return lists.join(later, _LISTENER_SONG_KEY, "left").selectExpr(
        *lists.columns, "hit IS NOT NULL AS hit"
    )


@scratch.tidy
def recommend(plays: DataFrame, limit: int = 10) -> DataFrame:
    """For each listener, `limit` songs that others played and they did not, or all if fewer exist."""
    heard = plays.groupBy(*_LISTENER_SONG_KEY).agg(log1p(F.count("*")).alias("weight"))
    heard = scratch.materialize(heard.filter("user_id IS NOT NULL"))
    if heard.isEmpty():
        return heard.selectExpr("user_id", "1 AS rank", "song_id", "weight AS score")
    return recommend_unplayed_songs(*fit_latent_factors(heard), heard, limit)


def fit_latent_factors(heard: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each listener's `taste` and each song's `vector`, whose inner product is the preference."""
    # Heavy accounts are damped, so that a venue that plays everything does not define taste.
    entries = lookup(
        heard, _count_songs_per_listener(heard), ["user_id"], spread_by=["song_id"]
    ).selectExpr(
        "user_id AS row", "song_id AS column", "weight / sqrt(songs) AS weight"
    )
    entries = scratch.materialize(entries)
    with factors(entries, LATENT_DIMENSIONS, _PASSES) as learned:
        tastes, basis = map(scratch.materialize, learned)
    return tastes.toDF("user_id", "taste"), basis.toDF("song_id", "vector")


def recommend_unplayed_songs(
    tastes: DataFrame, vectors: DataFrame, heard: DataFrame, limit: int
) -> DataFrame:
    """Each listener's `limit` unheard songs of highest `score`, by `rank`. Ties go to the smaller id.

    A listener whose taste is zero likes all songs equally, and gets some of the first tiers.
    """
    songs = scratch.materialize(
        vectors.withColumn("tier", _norm_tier(_l2_norm("vector")))
    )
    sizes = dict(songs.groupBy("tier").count().collect())
    songs_up_to = lit(list(accumulate(sizes.get(tier, 0) for tier in range(_MAX_TIER))))
    enough = size(
        F.filter(
            songs_up_to,
            lambda count: count < col("songs") + max(limit, _INITIAL_CANDIDATES),
        )
    )
    listeners = scratch.materialize(
        tastes.join(_count_songs_per_listener(heard), "user_id").withColumn(
            "looked_at", enough
        )
    )

    def offers(
        listeners: DataFrame, first_tier: Column, last_tier: Column, worth: Column
    ) -> DataFrame:
        tiers = explode(
            F.filter(
                lit(sorted(sizes)), lambda tier: tier.between(first_tier, last_tier)
            )
        )
        wanted = repartition_if_small(listeners, "user_id").withColumn("tier", tiers)
        score = dot(col("taste"), col("vector"), LATENT_DIMENSIONS)
        scored = lookup(wanted, songs, ["tier"], spread_by=["user_id"]).withColumn(
            "score", score
        )
        return (
            scored.filter(worth)
            .select(*_LISTENER_SONG_KEY, "score")
            .join(heard, _LISTENER_SONG_KEY, "left_anti")
        )

    def best(scored: DataFrame) -> DataFrame:
        return top_per_key(scored, ["user_id"], [desc("score"), "song_id"], limit)

    first = scratch.materialize(
        best(offers(listeners, lit(0), col("looked_at"), lit(True)))
    )
    bars = first.filter(f"rank = {limit}").selectExpr("user_id", "score AS bar")
    barred = scratch.materialize(
        listeners.filter(_l2_norm("taste") > 0).join(bars, "user_id")
    )
    shortest_useful = _ROUNDING_FACTOR * try_divide("bar", _l2_norm("taste"))
    more = offers(
        barred, col("looked_at") + 1, _norm_tier(shortest_useful), expr("score >= bar")
    )
    return best(first.drop("rank").unionByName(more)).select(
        "user_id", "rank", "song_id", "score"
    )


def _count_songs_per_listener(heard: DataFrame) -> DataFrame:
    return heard.groupBy("user_id").agg(F.count("*").alias("songs"))


def _l2_norm(vector: str) -> Column:
    return sqrt(dot(col(vector), col(vector), LATENT_DIMENSIONS))


def _norm_tier(length: Column) -> Column:
    """0 for a length of 1 or more, rising as it shrinks. All that is tiny or not positive is in the last."""
    tier = least(floor(-_TIERS_PER_HALVING * log2(length)), lit(_MAX_TIER))
    return greatest(tier, lit(0)).cast("int")
