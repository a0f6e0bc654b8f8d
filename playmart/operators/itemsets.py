"""Exact frequent item pairs and triples using level-wise Apriori search (Agrawal and Srikant, 1994).

MLlib's FP-growth cannot cap itemsets at three items, so a few accounts that play the same forty artists
would make it enumerate every subset of them.

Items are ordered rarest first and each itemset is generated from its rarest item, which avoids fan-out on
items that appear in nearly every basket. Pairs and triples are enumerated only for short baskets. Long
baskets are counted with bitmasks, for pairs that can still reach the support threshold and for triples
whose three pairs are all frequent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from playmart import scratch
from playmart.operators import baskets, long_baskets
from playmart.operators.joins import lookup, lookup_columns, prefilter_by_keys
from playmart.operators.numbering import write_with_ordered_ids

_PAIR = ("a", "b")
_TRIPLE = ("a", "b", "c")


@scratch.tidy
def frequent_pairs_and_triples(
    contents: DataFrame,
    basket: Sequence[str],
    min_baskets: int,
    one_in: int,
    longest_short: int = baskets.MAX_SHORT_BASKET_SIZE,
) -> DataFrame:
    """Find item pairs and triples in at least `min_baskets` baskets and with support of at least 1 / `one_in`.

    `contents` has one row per basket and `item`. Returns the sorted `items`, their `baskets` count,
    `support` (the fraction of all baskets) and `lift` (support relative to that of independent items).
    """
    contents = scratch.materialize(contents)
    sizes = baskets.basket_sizes(contents, basket)
    is_long = f"size > {longest_short}"
    basket_count, long_basket_count = sizes.selectExpr(
        "count(*)", f"count_if({is_long})"
    ).first()
    min_count = max(min_baskets, math.ceil(basket_count / one_in))

    items = write_with_ordered_ids(
        _count_frequent_itemsets(contents, ["item"], min_count).orderBy(
            "baskets", "item"
        ),
        "code",
    )
    encoded = baskets.encode_items(contents, basket, items)
    short_df, long_df = (
        baskets.split_baskets(encoded, basket, sizes.filter(is_long))
        if long_basket_count
        else (encoded, None)
    )
    basket_pairs = baskets.generate_ordered_pairs(
        scratch.materialize(short_df), basket, "item", _PAIR
    )
    if long_basket_count:
        masks = long_baskets.build_bitmasks(long_df)
        pairs = scratch.materialize(
            _find_frequent_pairs(
                scratch.materialize(_count_frequent_itemsets(basket_pairs, _PAIR, 1)),
                masks,
                min_count,
            )
        )
        triples = _find_frequent_triples(
            _count_frequent_itemsets(
                _generate_short_basket_triples(basket_pairs, pairs, basket), _TRIPLE, 1
            ),
            pairs,
            masks,
            min_count,
        )
    else:
        pairs = scratch.materialize(
            _count_frequent_itemsets(basket_pairs, _PAIR, min_count)
        )
        triples = _count_frequent_itemsets(
            _generate_short_basket_triples(basket_pairs, pairs, basket),
            _TRIPLE,
            min_count,
        )

    itemsets = scratch.materialize(pairs.unionByName(triples, allowMissingColumns=True))
    item_lookup = items.selectExpr("code", "item", "double(baskets) AS baskets")
    return lookup_columns(itemsets, item_lookup, ["a", "b", "c"], "left").selectExpr(
        "sort_array(array_compact(array(a_item, b_item, c_item))) AS items",
        "baskets",
        f"baskets / {basket_count} AS support",
        f"baskets * pow({basket_count}, nvl2(c, 2, 1)) / (a_baskets * b_baskets * nvl(c_baskets, 1)) AS lift",
    )


def _count_frequent_itemsets(
    df: DataFrame, item_cols: Sequence[str], min_count: int
) -> DataFrame:
    return (
        df.groupBy(*item_cols)
        .agg(count("*").alias("baskets"))
        .filter(f"baskets >= {min_count}")
    )


def _generate_short_basket_triples(
    basket_pairs: DataFrame, frequent_pairs: DataFrame, basket: Sequence[str]
) -> DataFrame:
    """Generate candidate (a, b, c) triples from short baskets. Triples with an infrequent pair can be pruned."""
    partners = lookup(
        basket_pairs, frequent_pairs, ["a", "b"], "left_semi", spread_by=basket
    ).withColumnRenamed("b", "with_a")
    candidates = baskets.generate_ordered_pairs(
        partners, [*basket, "a"], "with_a", ("b", "c")
    )
    return prefilter_by_keys(
        candidates, frequent_pairs.selectExpr("a AS b", "b AS c"), ["b", "c"]
    )


def _find_frequent_pairs(
    short_counts: DataFrame, masks: DataFrame, min_count: int
) -> DataFrame:
    """Find frequent pairs given their short-basket counts. The `baskets` total includes the `long` count."""
    long_counts = masks.selectExpr(
        "item", "bit_count(mask) + elsewhere AS reach"
    ).distinct()
    short_candidates = lookup_columns(
        short_counts, scratch.materialize(long_counts), ["a", "b"], "left"
    ).filter(f"baskets + least(ifnull(a_reach, 0), ifnull(b_reach, 0)) >= {min_count}")
    # A pair with no short basket can be frequent only if both items are frequent in long baskets alone.
    frequent_items = scratch.materialize(
        long_baskets.explode_bitmasks(
            masks.filter(f"bit_count(mask) + elsewhere >= {min_count}")
        )
    )
    long_candidates = (
        long_baskets.meetings(frequent_items)
        .filter(f"at_most >= {min_count}")
        .selectExpr("item", "partner_item", "0L")
    )
    return _filter_by_total_support(
        short_candidates.select("a", "b", "baskets").union(long_candidates),
        _PAIR,
        masks,
        min_count,
    )


def _find_frequent_triples(
    short_counts: DataFrame, frequent_pairs: DataFrame, masks: DataFrame, min_count: int
) -> DataFrame:
    """Find frequent triples. A triple with no short basket needs all three pairs frequent in long baskets."""
    long_pairs = frequent_pairs.filter(f"long >= {min_count}").select("a", "b")
    extended_pairs = lookup(
        long_pairs, long_pairs.toDF("a", "c"), ["a"], spread_by=["b"]
    ).filter("b < c")
    long_candidates = extended_pairs.join(
        long_pairs.toDF("b", "c"), ["b", "c"], "left_semi"
    ).selectExpr("a", "b", "c", "0L")
    return _filter_by_total_support(
        short_counts.union(long_candidates), _TRIPLE, masks, min_count
    )


def _filter_by_total_support(
    candidates: DataFrame, item_cols: Sequence[str], masks: DataFrame, min_count: int
) -> DataFrame:
    short_counts = scratch.materialize(
        candidates.groupBy(*item_cols).agg(F.max("baskets").alias("baskets"))
    )
    counts = long_baskets.with_long_basket_support(short_counts, item_cols, masks)
    return counts.withColumn("baskets", expr("baskets + long")).filter(
        f"baskets >= {min_count}"
    )
