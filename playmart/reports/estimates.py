"""Approximate reports using sketches: compact, bounded-error summaries that merge across tasks and periods."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    split,
)

from playmart.functions.clock import month_start, utc_date
from playmart.plans.star import IS_PAID, IS_PLAY
from playmart.reports.sessions import IN_TIMED_SESSION, SESSION
from playmart.schema import Table, fields

LISTENER_SKETCHES = Table(
    "listener_sketches", fields(artist_id="string", month_start="date", sketch="binary")
)

# 2^14 HyperLogLog registers give a standard error of 0.8%. Low-cardinality sketches use far less space.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# A frequent-items sketch has a maximum count error of 3.5 * rows / counters; this value keeps it
# below a fifth of the requested share.
_COUNTERS_PER_INVERSE_SHARE = 20


def listener_sketches(facts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of listeners per artist and month. Duplicate facts have no effect."""
    return (
        facts.filter("user_id IS NOT NULL")
        .groupBy("artist_id", month_start("start_time").alias("month_start"))
        .agg(hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_artist_listeners(sketches: DataFrame) -> DataFrame:
    """Merge sketches across loads to estimate distinct listeners per artist, monthly and overall (`all`)."""
    period = expr("explode(array(left(string(month_start), 7), 'all'))")
    return (
        sketches.withColumn("period", period)
        .groupBy("artist_id", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"))
    )


def estimate_session_quantiles(
    events: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate duration percentiles for free, paid and all sessions. Any paid event marks a session as paid."""
    sessions = (
        events.filter(IN_TIMED_SESSION)
        .groupBy(*SESSION)
        .agg(
            expr("max(ts) - min(ts) AS length_ms"), expr(f"bool_or({IS_PAID}) AS paid")
        )
    )
    length_percentiles = percentile_approx(
        "length_ms", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        sessions.withColumn(
            "tier", expr("explode(array(IF(paid, 'paid', 'free'), 'all'))")
        )
        .groupBy("tier")
        .agg(count("*").alias("sessions"), length_percentiles.alias("lengths"))
        .select("tier", "sessions", posexplode("lengths").alias("no", "length_ms"))
        .select(
            "tier",
            get(lit(list(percentiles)), "no").alias("percentile"),
            "sessions",
            "length_ms",
        )
    )


def find_heavy_hitter_songs(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find songs with at least `min_share` of a month's logged plays. False positives have at least half that."""
    plays = events.filter(
        f"{IS_PLAY} AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL"
    )
    # The sketch takes one string per row. Length-prefix the artist so the composite key splits unambiguously.
    song_key = expr("concat(length(artist), ':', artist, song) AS name")
    keyed_plays = plays.select(utc_date("ts").alias("day"), song_key)
    share_threshold = 0.75 * min_share
    num_counters = math.ceil(_COUNTERS_PER_INVERSE_SHARE / min_share)
    monthly_top_k = keyed_plays.groupBy(month_start("day").alias("month_start")).agg(
        count("*").alias("month_plays"),
        expr(
            f"approx_top_k(name, {math.ceil(2 / min_share)}, {num_counters}) AS frequent"
        ),
    )
    return (
        monthly_top_k.selectExpr("month_start", "month_plays", "inline(frequent)")
        .filter(f"count >= {share_threshold} * month_plays")
        .withColumn("parts", split("item", ":", 2))
        .selectExpr(
            "month_start",
            "left(parts[1], int(parts[0])) AS artist",
            "substr(parts[1], int(parts[0]) + 1) AS song",
            "count AS plays",
            "month_plays",
        )
    )
