"""Shared helpers for basket data, with one row per basket and `item`.

Baskets are classified as short or long. Only short baskets, whose size is bounded, are collected into
arrays and expanded into pairs. Downstream operators handle long baskets separately, with exact results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, sort_array

from playmart import scratch
from playmart.operators.joins import lookup
from playmart.operators.numbering import assign_sequential_ids

MAX_SHORT_BASKET_SIZE = 512


def basket_sizes(basket_items: DataFrame, basket_keys: Sequence[str]) -> DataFrame:
    """Return the item count (`size`) of each basket."""
    return basket_items.groupBy(*basket_keys).agg(count("*").alias("size"))


def encode_items(
    basket_items: DataFrame, basket_keys: Sequence[str], item_codes: DataFrame
) -> DataFrame:
    """Replace each item with its `code` from `item_codes`, dropping unmatched items."""
    encoded = lookup(
        basket_items, item_codes.select("item", "code"), ["item"], spread_by=basket_keys
    )
    return encoded.selectExpr(*basket_keys, "code AS item")


def split_baskets(
    basket_items: DataFrame, basket_keys: Sequence[str], long_baskets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split items into short-basket and long-basket rows. `long_baskets` is a subset of `basket_sizes` output.

    Long-basket rows are returned as (long_basket, item), with ids assigned from 0 in ascending size order.
    """
    sorted_baskets = scratch.materialize(
        long_baskets.orderBy("size", *basket_keys).drop("size")
    )
    long_basket_ids = scratch.materialize(
        assign_sequential_ids(sorted_baskets, "long_basket")
    )
    joined = lookup(
        basket_items, long_basket_ids, basket_keys, "left", spread_by=["item"]
    )
    long_basket_items = joined.filter("long_basket IS NOT NULL").select(
        "long_basket", "item"
    )
    return joined.filter("long_basket IS NULL").drop(
        "long_basket"
    ), scratch.materialize(long_basket_items)


def generate_ordered_pairs(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    output_cols: tuple[str, str],
) -> DataFrame:
    """Return the group keys and all value pairs per group, smaller value first. Group sizes must be bounded."""
    first_col, second_col = output_cols
    return (
        df.groupBy(*group_keys)
        .agg(sort_array(collect_list(value_col)).alias("_values"))
        .selectExpr("*", f"posexplode(_values) AS (_position, {first_col})")
        .selectExpr(
            *group_keys,
            first_col,
            f"explode(slice(_values, _position + 2, size(_values))) AS {second_col}",
        )
    )
