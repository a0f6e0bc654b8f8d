"""Queries that train and apply each model on a warehouse or on the staging tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.models import listeners, recommendations
from playmart.plans.star import Source, Star


def recommend_songs(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend ten unplayed songs per listener, backtested on the last two weeks of plays."""
    return recommendations.backtest(
        Star.of(spark, source).facts("user_id", "song_id", "start_time")
    )


def similar_listeners(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of accounts that play nearly the same songs."""
    return listeners.find_similar_listeners(Star.of(spark, source).matches())


def segment_listeners(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster listeners into four segments by time-of-day and weekend activity."""
    return listeners.segment_listeners(
        Star.of(spark, source).facts("user_id", "start_time")
    )


def predict_listener_churn(spark: SparkSession, source: Source) -> DataFrame:
    """Predict which listeners will be inactive for four weeks, based on earlier activity."""
    return listeners.predict_churn(Star.of(spark, source).events)
