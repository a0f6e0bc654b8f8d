"""Listener activity, retention and conversion reports, computed directly from the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    date_diff,
    expr,
    lag,
    lead,
    least,
    lit,
    try_divide,
)

from playmart import scratch
from playmart.functions.clock import SECOND_MS, utc_date, week_start
from playmart.operators.joins import lookup, union_all
from playmart.plans.star import IS_PAID, IS_PLAY

FUNNEL_STEPS = {
    "free_play": f"{IS_PLAY} AND level = 'free'",
    "upgrade_page": "page = 'Upgrade'",
    "upgrade_submitted": "page = 'Submit Upgrade'",
    "paid_play": f"{IS_PLAY} AND {IS_PAID}",
}


def _play_days(events: DataFrame) -> DataFrame:
    plays = events.filter(f"{IS_PLAY} AND user_id IS NOT NULL AND ts IS NOT NULL")
    return plays.select("user_id", utc_date("ts").alias("day"))


def active_listeners(events: DataFrame) -> DataFrame:
    """Return exact distinct listener counts per day and over trailing 7-day and 28-day windows.

    For each date, only a listener's most recent active day counts, so sums replace distinct counts.
    The window input has at most one row per listener and calendar day.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    span_days = least(date_diff(lead("day").over(user_window), "day"), lit(28))
    activity_spans = (
        _play_days(events)
        .distinct()
        .withColumns(
            {"span": span_days, "is_first": lag("day").over(user_window).isNull()}
        )
        .groupBy("day", "span", "is_first")
        .count()
    )
    return (
        activity_spans.selectExpr("*", "explode(sequence(0, span - 1)) AS age")
        .groupBy(date_add("day", "age").alias("activity_date"))
        .agg(
            expr("sum(IF(age < 1, count, 0)) AS active_1d"),
            expr("sum(IF(age < 7, count, 0)) AS active_7d"),
            expr("sum(count) AS active_28d"),
            expr("sum(IF(age < 1 AND is_first, count, 0)) AS new_listeners"),
        )
        .filter("active_1d > 0")
        .withColumn("stickiness", expr("active_1d / active_28d"))
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Return weekly retention rates, with listeners grouped into cohorts by the week of their first play."""
    user_weeks = (
        _play_days(events).select("user_id", week_start("day").alias("week")).distinct()
    )
    cohort_activity = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS week_offset")
        )
        .agg(count("*").alias("active_users"))
    )
    # Every member is active in the cohort's first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.withColumn("cohort_users", cohort_size).selectExpr(
        "cohort_week",
        "week_offset",
        "cohort_users",
        "active_users",
        "active_users / cohort_users AS retention",
    )


def upgrade_funnel(
    events: DataFrame, steps: dict[str, str] = FUNNEL_STEPS
) -> DataFrame:
    """Return the user count, conversion rate and mean time to convert for each funnel step.

    `steps` maps step names to SQL predicates. Each step must occur strictly after the previous one.
    """
    valid_events = events.filter("user_id IS NOT NULL AND ts IS NOT NULL")
    step_summaries, converted_users = [], None
    for step_no, (step, condition) in enumerate(steps.items(), 1):
        step_events = valid_events.filter(condition).select("user_id", "ts")
        if converted_users is None:
            step_events = step_events.withColumn("since", lit(None).cast("bigint"))
            previous_count = lit(None)
        else:
            previous_step = converted_users.selectExpr("user_id", "ts AS since")
            step_events = lookup(
                step_events, previous_step, ["user_id"], spread_by=["ts"]
            ).filter("ts > since")
            previous_count = converted_users.selectExpr("count(*)").scalar()
        converted_users = scratch.materialize(
            step_events.groupBy("user_id", "since").agg(F.min("ts").alias("ts"))
        )
        metrics = converted_users.selectExpr(
            "count(*) AS users", f"avg(ts - since) / {SECOND_MS} AS mean_seconds"
        )
        step_summaries.append(
            metrics.select(
                lit(step_no).alias("step_no"),
                lit(step).alias("step"),
                "users",
                try_divide("users", previous_count).alias("conversion"),
                "mean_seconds",
            )
        )
    return union_all(step_summaries)
