"""Row count reconciliation between logs and facts, and between facts and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from playmart.functions.clock import utc_date
from playmart.operators.joins import lookup
from playmart.operators.repeats import with_fingerprint
from playmart.plans.star import EVENT_ID, IS_PLAY, SONG_KEY, Star, catalog_entries
from playmart.schema import Table


def compute_join_coverage(
    facts: DataFrame, dimension: DataFrame, table: Table
) -> DataFrame:
    """Return one row counting the facts an inner join with the dimension would drop, match once or fan out."""
    join_key = table.columns[0]
    facts_per_key = facts.groupBy(join_key).agg(count("*").alias("facts"))
    matches_per_key = dimension.groupBy(join_key).agg(count("*").alias("matches"))
    metric_exprs = {
        "null_key": f"IF({join_key} IS NULL, facts, 0)",
        "no_match": f"IF({join_key} IS NOT NULL AND matches IS NULL, facts, 0)",
        "one_match": "IF(matches = 1, facts, 0)",
        "many_matches": "IF(matches > 1, facts, 0)",
        "joined_rows": "facts * matches",
    }
    return facts_per_key.join(matches_per_key, join_key, "left").selectExpr(
        f"'{table.name}' AS dimension",
        *[f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metric_exprs.items()],
    )


def reconcile_daily_counts(star: Star) -> DataFrame:
    """Reconcile daily plays with fact rows, accounting for duplicates, unmatched plays and multiple matches."""
    entries = catalog_entries(star.catalog)
    song_counts = entries.groupBy(*SONG_KEY).agg(
        count_distinct("song_id").alias("songs")
    )
    logged_plays = with_fingerprint(
        star.events.filter(IS_PLAY), [EVENT_ID, *SONG_KEY, "ts"]
    )
    joined = lookup(
        logged_plays, song_counts, SONG_KEY, "left", spread_by=[EVENT_ID]
    ).drop(EVENT_ID)
    plays = with_fingerprint(
        joined.withColumn("play_date", utc_date("ts")), ["play_date", "songs"]
    )
    play_counts = (
        plays.groupBy(*plays.columns)
        .agg(count("*").alias("copies"))
        .groupBy("play_date")
        .agg(
            F.sum("copies").alias("staged_rows"),
            count("*").alias("plays"),
            F.expr("count_if(coalesce(songs, 0) = 0) AS unmatched"),
            F.expr("count_if(songs = 1) AS matched_once"),
            F.expr("count_if(songs > 1) AS matched_many"),
        )
    )
    play_date = col("start_time").cast("date").alias("play_date")
    fact_counts = (
        star.facts("start_time").groupBy(play_date).agg(count("*").alias("facts"))
    )
    return play_counts.join(fact_counts, "play_date", "left").fillna(0, ["facts"])
