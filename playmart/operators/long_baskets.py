"""Count item co-occurrences in long baskets using bitmasks, without collecting any basket's items.

Baskets have consecutive IDs and are grouped into 64-bit words. An item has one row per `word` it occurs
in, with a `mask` of its baskets in that word, so one comparison counts up to 64 baskets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, expr

from playmart import scratch
from playmart.operators.joins import lookup
from playmart.operators.sizing import get_shuffle_partitions


def build_bitmasks(long_df: DataFrame) -> DataFrame:
    """Aggregate (long_basket, item) rows into one `mask` per `item` and `word`.

    `elsewhere` is the item's basket count in all other words.
    """
    mask = expr("bit_or(shiftleft(1L, int(long_basket % 64))) AS mask")
    masks = scratch.materialize(
        long_df.groupBy("item", expr("long_basket DIV 64 AS word")).agg(mask)
    )
    totals = masks.groupBy("item").agg(F.sum(bit_count("mask")).alias("total"))
    joined = lookup(masks, totals, ["item"], spread_by=["word"])
    return scratch.materialize(
        joined.selectExpr(*masks.columns, "total - bit_count(mask) AS elsewhere")
    )


def explode_bitmasks(masks: DataFrame) -> DataFrame:
    """Explode each mask into one row per set `bit`."""
    return masks.selectExpr("*", "explode(sequence(0, 63)) AS bit").filter(
        "bit_get(mask, bit) = 1"
    )


def meetings(masks: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Self-join `explode_bitmasks` output into co-occurring pairs, once per word, smaller item first.

    `met` counts the shared baskets in that word, and `at_most` is an upper bound across all words. The
    second item's non-key columns are prefixed with `partner_`. Filters on the result are pushed into
    the join, so rejected pairs are never materialized. With `within`, a pair is emitted for every
    basket in which both items match on those columns.
    """
    join_keys = ["word", "bit", *within]
    right = masks.toDF(
        *[name if name in join_keys else f"partner_{name}" for name in masks.columns]
    )
    left = masks.repartition(get_shuffle_partitions(masks.sparkSession), "item", "word")
    dedup_filter = (
        "true" if within else "mask & partner_mask & ~shiftleft(-1L, bit) = 0"
    )
    return (
        lookup(left, right, join_keys, spread_by=["item"], skewed_like=masks)
        .filter(f"item < partner_item AND {dedup_filter}")
        .withColumn("met", expr("bit_count(mask & partner_mask)"))
        .withColumn("at_most", expr("met + least(elsewhere, partner_elsewhere)"))
    )


def with_long_basket_support(
    itemsets: DataFrame, item_cols: Sequence[str], masks: DataFrame
) -> DataFrame:
    """Add `long`, the number of long baskets that contain each itemset.

    Itemsets must be distinct, and `item_cols` should list the rarest item first.
    """
    first_col, *other_cols = item_cols
    intersection = lookup(
        itemsets.select(*item_cols),
        masks.selectExpr(f"item AS {first_col}", "word", "mask"),
        [first_col],
        spread_by=other_cols,
    )
    for item_col in other_cols:
        item_masks = masks.selectExpr(f"item AS {item_col}", "word", "mask AS theirs")
        intersection = (
            intersection.join(item_masks, [item_col, "word"])
            .withColumn("mask", expr("mask & theirs"))
            .drop("theirs")
        )
    counts = intersection.groupBy(*item_cols).agg(
        F.sum(bit_count("mask")).alias("long")
    )
    return itemsets.join(counts, list(item_cols), "left").fillna(0, ["long"])
