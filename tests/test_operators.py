"""Compare general-purpose operators with brute-force results on skewed data."""

import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, lit

from playmart import scratch
from playmart.operators.joins import (
    SALT,
    SaltingPlan,
    lookup,
    find_missing_rows,
    prefilter_by_keys,
)
from playmart.operators.numbering import assign_sequential_ids
from playmart.operators.ranking import latest_per_key, top_per_key
from playmart.operators.repeats import deduplicate
from playmart.operators.sizing import estimate_size_bytes
from tests.support import to_multiset, changed_settings, values


@pytest.fixture
def skewed(spark):
    """A DataFrame where a third of the rows have key 0 and about a tenth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 = 0 THEN NULL ELSE id % 500 END AS key"
    )
    return spark.range(6000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(700).selectExpr("nullif(id % 400, 5) AS key", "id AS value")
    assert to_multiset(
        lookup(skewed, lookup_df, ["key"], how, spread_by=["id"])
    ) == to_multiset(skewed.join(lookup_df, "key", how))


def test_salting_splits_hot_keys_with_limited_replication(spark, skewed):
    salting = SaltingPlan.measure(skewed, ["key"])
    max_bucket_size = max(
        to_multiset(salting.spread(skewed, ["id"]), "key", SALT).values()
    )
    assert max_bucket_size < 6000 / 20
    assert salting.replicate(spark.range(5000).toDF("key")).count() < 5000 * 1.2


def test_find_missing_rows_treats_nulls_as_equal(spark):
    incoming_df = spark.createDataFrame(
        [(1, None), (None, None), (2, ""), (3, "c")], "a int, b string"
    )
    existing_df = spark.createDataFrame(
        [(1, None), (None, None), (2, None)], "a int, b string"
    )
    assert to_multiset(
        find_missing_rows(incoming_df, existing_df, ["a", "b"])
    ) == Counter([(2, ""), (3, "c")])


def test_find_missing_rows_prefilters_large_table(spark):
    incoming_df = spark.range(99_998, 100_002)
    existing_df = spark.range(100_000)
    with changed_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                estimate_size_bytes(existing_df) // 2
            )
        },
    ):
        assert values(find_missing_rows(incoming_df, existing_df, ["id"]), "id") == [
            100_000,
            100_001,
        ]


def test_prefilter_handles_null_keys_and_wider_key_types(spark):
    large_df = spark.range(100_000).selectExpr("nullif(id, 0) AS id")
    keys_df = spark.range(3).selectExpr("int(nullif(id, 0)) AS id")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert values(prefilter_by_keys(large_df, keys_df, ["id"]), "id") == [
            None,
            1,
            2,
        ]
        assert prefilter_by_keys(large_df, large_df, ["id"]) is large_df


def test_deduplicate_compares_columns_excluded_from_output(spark):
    rows = [
        (5, "x", None),
        (3, "x", None),
        (4, None, "x"),
        (6, "", "x"),
        (7, "x", ""),
        (8, None, None),
    ]
    df = spark.createDataFrame(rows, "id int, a string, b string").withColumn(
        "kept", lit(1)
    )
    assert values(deduplicate(df, ["kept"], "id"), "id") == [3, 4, 6, 7, 8]
    assert deduplicate(df.drop("id"), ["kept"]).count() == 5


def test_latest_and_top_rows_per_key(spark):
    rows = [("a", None, "null"), ("a", 1, None), ("a", 0, "old"), ("b", None, "only")]
    df = spark.createDataFrame(rows, "key string, time int, value string")
    assert to_multiset(latest_per_key(df, ["key"], ["time"])) == Counter(
        [rows[1], rows[3]]
    )
    top_df = top_per_key(df, ["key"], [desc("time")], 2)
    assert to_multiset(top_df, "value", "rank") == Counter(
        [(None, 1), ("old", 2), ("only", 1)]
    )


@pytest.fixture
def timeline():
    rng = random.Random(7)
    times = rng.sample(range(-3000, 3000), 600)
    return sorted(
        (rng.choice("aaabcd"), time, rng.choice([None, *range(-5, 90)]))
        for time in times
    )


def test_sequential_ids_are_contiguous_and_independent_of_file_splits(spark):
    materialized_df = scratch.materialize(spark.range(1000).repartition(7, "id"))
    baseline = to_multiset(assign_sequential_ids(materialized_df, "no", 40))
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert to_multiset(assign_sequential_ids(materialized_df, "no", 40)) == baseline
    assert sorted(row_id for row_id, _ in baseline.elements()) == list(range(40, 1040))


def test_sequential_ids_follow_sort_order(spark):
    sorted_df = scratch.materialize(
        spark.range(500).repartitionByRange(6, "id").sortWithinPartitions("id")
    )
    assert assign_sequential_ids(sorted_df, "no").filter("no <> id").isEmpty()


def test_sequential_ids_follow_task_order_beyond_100000_tasks(spark, tmp_path):
    for i, task_id in enumerate([7, 20_000, 100_000]):
        pq.write_table(pa.table({"id": [i]}), tmp_path / f"part-{task_id:05}.parquet")
    assert (
        assign_sequential_ids(spark.read.parquet(str(tmp_path)), "no")
        .filter("no = id")
        .count()
        == 3
    )
