"""Revenue reports: subscription changes and artist payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, year

from playmart import scratch
from playmart.functions.clock import month_start, utc_date, week_start
from playmart.operators.joins import lookup
from playmart.operators.ordered import running_sum, with_preceding
from playmart.plans.star import IS_PAID

# Payouts are integer millionths of one monthly fee, rounded down, to avoid floating-point drift in sums.
FEE_MICROS = 1_000_000


def subscription_changes(level_history: DataFrame) -> DataFrame:
    """Count subscription changes and end-of-week paid subscribers for each week with a change.

    `new_payers` were on the paid level when first seen; `upgrades` moved to it from another level.
    """
    transitions_sql = "IF(version = 1, 'new', 'up'), valid_from, 'down', valid_to"
    weekly_changes = scratch.materialize(
        level_history.filter(IS_PAID)
        .selectExpr(f"stack(2, {transitions_sql}) AS (move, ts)")
        .filter("ts IS NOT NULL")
        .withColumn("day", utc_date("ts"))
        .groupBy(week_start("day").alias("week_start"))
        .agg(
            expr("count_if(move = 'new') AS new_payers"),
            expr("count_if(move = 'up') AS upgrades"),
            expr("count_if(move = 'down') AS downgrades"),
        )
    )
    net_change = expr("new_payers + upgrades - downgrades")
    with_prior_totals = with_preceding(
        weekly_changes,
        {"payers": running_sum(net_change)},
        keys=[],
        order=["week_start"],
        slices=[year("week_start")],
    )
    return with_prior_totals.withColumn("payers", col("payers") + net_change)


@scratch.tidy
def artist_payouts(facts: DataFrame) -> DataFrame:
    """Calculate monthly artist payouts under the pro-rata and user-centric models.

    Each listener with a paid play contributes one fee. `pooled_micros` (pro-rata) splits all fees across
    all paid plays, so heavy listeners have more influence on the allocation. `per_listener_micros`
    (user-centric) splits each listener's fee across that listener's own paid plays.
    """
    listener_month_keys = ["month_start", "user_id"]
    listener_artist_plays = scratch.materialize(
        facts.filter(f"{IS_PAID} AND user_id IS NOT NULL")
        .groupBy(month_start("start_time").alias("month_start"), "user_id", "artist_id")
        .agg(count("*").alias("plays"))
    )
    listener_totals = listener_artist_plays.groupBy(*listener_month_keys).agg(
        F.sum("plays").alias("listener_plays")
    )
    monthly_totals = listener_totals.groupBy("month_start").agg(
        expr(f"CAST(count(*) AS DECIMAL(19)) * {FEE_MICROS} AS pool"),
        F.sum("listener_plays").alias("month_plays"),
    )
    artist_totals = (
        lookup(
            listener_artist_plays,
            listener_totals,
            listener_month_keys,
            spread_by=["artist_id"],
        )
        .groupBy("month_start", "artist_id")
        .agg(
            F.sum("plays").alias("paid_plays"),
            count("*").alias("paying_listeners"),
            expr(
                f"sum(plays * {FEE_MICROS} DIV listener_plays) AS per_listener_micros"
            ),
        )
    )
    # The monthly totals are safe to broadcast: one row per calendar month.
    return artist_totals.join(broadcast(monthly_totals), "month_start").selectExpr(
        *artist_totals.columns, "pool * paid_plays DIV month_plays AS pooled_micros"
    )
