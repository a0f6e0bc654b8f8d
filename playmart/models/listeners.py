"""Listener models: account similarity, time-of-day segmentation and churn prediction."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, lit

from playmart import scratch
from playmart.functions.clock import DAY_MS
from playmart.operators.set_similarity import similar_sets
from playmart.plans.star import IS_ERROR, IS_PAID, IS_PLAY
from playmart.session import run_concurrently

TIME_SHARES = {
    "night_share": "hour(start_time) BETWEEN 0 AND 5",
    "morning_share": "hour(start_time) BETWEEN 6 AND 11",
    "afternoon_share": "hour(start_time) BETWEEN 12 AND 17",
    "evening_share": "hour(start_time) BETWEEN 18 AND 23",
    "weekend_share": "dayofweek(start_time) IN (1, 7)",
}

# Aggregates over a listener's active days; `age` is the number of whole days before the cutoff.
CHURN_FEATURES = {
    "days_away": "min(age)",
    "log_days_away": "log1p(min(age))",
    "log_tenure": "log1p(max(age))",
    "log_active_days": "log1p(count(*))",
    "log_visits_missed": "log1p(min(age) * count(*) / (max(age) - min(age) + 7))",
    "days_last_week": "count_if(age < 7)",
    "days_last_month": "count_if(age < 28)",
    "log_plays": "log1p(sum(plays))",
    "paid_share": "sum(paid) / sum(events)",
    "error_share": "sum(errors) / sum(events)",
}

# K-means can converge to a poor local optimum, so keep the best of several runs. Random initialization
# always yields one centroid per segment, given enough distinct points.
_KMEANS_INIT_MODES = ("k-means||", "k-means||", "random")


def find_similar_listeners(
    facts: DataFrame, threshold: float = 0.5, min_songs: int = 10
) -> DataFrame:
    """Find all pairs of accounts that play nearly the same songs, such as duplicates or streaming farms."""
    interactions = facts.filter("user_id IS NOT NULL").selectExpr(
        "user_id AS owner", "song_id AS item"
    )
    pairs = similar_sets(interactions.distinct(), threshold, min_songs)
    return pairs.toDF("user_a", "user_b", "shared_songs", "similarity")


@scratch.tidy
def segment_listeners(facts: DataFrame, segments: int = 4) -> DataFrame:
    """Return each listener's time-of-day and weekend play shares, with the resulting k-means `segment`."""
    share_exprs = [
        expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in TIME_SHARES.items()
    ]
    profiles = scratch.materialize(
        facts.filter("user_id IS NOT NULL").groupBy("user_id").agg(*share_exprs)
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    assembler = VectorAssembler(inputCols=list(TIME_SHARES), outputCol="features")
    points = assembler.transform(
        scratch.materialize(profiles.groupBy(*TIME_SHARES).count())
    )

    def fit(seed: int, init_mode: str) -> KMeansModel:
        # Unlike the default solver, the row solver accepts fewer points than segments.
        kmeans = KMeans(
            k=segments, initMode=init_mode, seed=seed, solver="row", weightCol="count"
        )
        return kmeans.setPredictionCol("segment").fit(points)

    models = run_concurrently(
        facts.sparkSession,
        [partial(fit, *args) for args in enumerate(_KMEANS_INIT_MODES)],
    )
    best_model = min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(assembler.transform(profiles)).drop("features")


@scratch.tidy
def predict_churn(events: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Return each listener's churn probability and label, where churn is no activity in the last `horizon_days`.

    Features use only events before that window. Every listener is scored, but the `test` split
    (ids divisible by five) is held out from training.
    """
    examples = scratch.materialize(_build_churn_examples(events, horizon_days))
    probability = _fit_churn_model(examples.filter("split = 'train'"))
    return examples.select(
        "user_id", "split", "churned", probability.alias("churn_probability")
    )


def _build_churn_examples(events: DataFrame, horizon_days: int) -> DataFrame:
    """Build the features, `split` and `churned` label for each listener active before the cutoff."""
    valid_events = events.filter("user_id IS NOT NULL AND ts IS NOT NULL")
    cutoff = (valid_events.agg(F.max("ts")).first()[0] or 0) - horizon_days * DAY_MS
    age = expr(f"IF(ts < {cutoff}, ({cutoff} - ts) DIV {DAY_MS}, NULL) AS age")
    daily_activity = scratch.materialize(
        valid_events.groupBy("user_id", age).agg(
            count("*").alias("events"),
            expr(f"count_if({IS_PLAY}) AS plays"),
            expr(f"count_if({IS_PAID}) AS paid"),
            expr(f"count_if({IS_ERROR}) AS errors"),
        )
    )
    retained_listeners = daily_activity.filter("age IS NULL").selectExpr(
        "user_id", "true AS returned"
    )
    return (
        daily_activity.filter("age IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *[
                expr(f"double({feature_sql}) AS {name}")
                for name, feature_sql in CHURN_FEATURES.items()
            ]
        )
        .join(retained_listeners, "user_id", "left")
        .selectExpr(
            "*",
            "IF(user_id % 5 = 0, 'test', 'train') AS split",
            "returned IS NULL AS churned",
        )
    )


def _fit_churn_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return the churn probability as a column expression over the features."""
    num_examples, num_churned = train_df.selectExpr(
        "count(*)", "count_if(churned)"
    ).first()
    if num_churned in (0, num_examples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed churn rate.
        return lit((num_churned + 1) / (num_examples + 2))
    assembler = VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="features")
    labelled = assembler.transform(train_df).selectExpr(
        "features", "double(churned) AS label"
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(labelled)
    weights = zip(CHURN_FEATURES, model.coefficients.toArray().tolist())
    log_odds = sum(
        (col(name) * weight for name, weight in weights), lit(model.intercept)
    )
    return 1 / (1 + exp(-log_odds))
