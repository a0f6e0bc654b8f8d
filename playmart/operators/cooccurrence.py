"""Exact top-k item similarity by basket co-occurrence, for baskets of any size.

Pairs are enumerated only for short baskets. Four optimizations keep long baskets tractable and exact:

- Items in the same set of long baskets form a cohort, and comparisons are made between cohorts. Two
  baskets that contain every item cost a single comparison.
- Two cohorts that share several long baskets share at least one besides the longest. The longest basket
  is therefore excluded from candidate generation and only adds one to the count of pairs found elsewhere.
- Among the partners that share a given number of long baskets and no short basket with an item, the
  rarest are the most similar. A few of those, plus the short-basket pairs, cover the item's top k.
- A first pass over small groups of cohorts in each basket gives every cohort a lower bound on its top-k
  similarity. Cohort pairs that cannot reach either side's bound are pruned inside the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr

from playmart import scratch
from playmart.operators import baskets, long_baskets
from playmart.operators.joins import lookup, lookup_columns
from playmart.operators.numbering import write_with_ordered_ids
from playmart.operators.ranking import top_per_key
from playmart.operators.repeats import set_fingerprint

_PAIR = ("item", "partner")
_COHORT_PAIR = ("item_cohort", "partner_cohort")

# Approximate number of cohorts per group in the first pass, which computes the similarity lower bounds.
_FIRST_LOOK = 24


@scratch.tidy
def closest_partners(
    contents: DataFrame,
    basket: Sequence[str],
    limit: int,
    min_shared: int,
    longest_short: int = baskets.MAX_SHORT_BASKET_SIZE,
) -> DataFrame:
    """Return each `item`'s `limit` most similar `partner`s that share at least `min_shared` baskets.

    `contents` has one row per basket and item. `similarity` is the Jaccard index: the `shared` baskets
    divided by those containing either item. `rank` starts at 1, and ties go to the smaller partner.
    """
    if min_shared < 2:
        raise ValueError("partners must share at least two baskets")
    support_filter = f"shared >= {min_shared}"
    contents = scratch.materialize(contents)
    item_counts = contents.groupBy("item").agg(count("*").alias("baskets"))
    # Codes are assigned rarest first, so for equal overlap the lowest code is also the best partner.
    items = write_with_ordered_ids(
        item_counts.filter(f"baskets >= {min_shared}").orderBy("baskets", "item"),
        "code",
    )
    encoded = baskets.encode_items(contents, basket, items)

    long_basket_sizes = baskets.basket_sizes(contents, basket).filter(
        f"size > {longest_short}"
    )
    if long_basket_sizes.isEmpty():
        pairs = _symmetrize_pairs(
            _count_short_basket_pairs(encoded, basket).filter(support_filter)
        )
    else:
        short_df, long_df = baskets.split_baskets(encoded, basket, long_basket_sizes)
        pairs = _add_long_basket_counts(
            _count_short_basket_pairs(short_df, basket),
            long_df,
            items,
            min_shared,
            limit,
        )

    item_lookup = items.selectExpr("code", "item AS name", "baskets")
    scored = lookup_columns(scratch.materialize(pairs), item_lookup, _PAIR).selectExpr(
        "item_name AS item",
        "partner_name AS partner",
        "shared",
        "shared / (item_baskets + partner_baskets - shared) AS similarity",
    )
    return top_per_key(scored, ["item"], [desc("similarity"), "partner"], limit)


def _count_short_basket_pairs(contents: DataFrame, basket: Sequence[str]) -> DataFrame:
    """Count the `shared` short baskets of each unordered item pair."""
    pairs = baskets.generate_ordered_pairs(contents, basket, "item", _PAIR)
    return pairs.groupBy(*_PAIR).agg(count("*").alias("shared"))


def _symmetrize_pairs(
    pairs: DataFrame, pair_cols: tuple[str, str] = _PAIR
) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, {0}, {1}, {1}, {0}) AS ({0}, {1})".format(*pair_cols), "shared"
    )


def _add_long_basket_counts(
    short_pairs: DataFrame,
    long_df: DataFrame,
    items: DataFrame,
    min_shared: int,
    limit: int,
) -> DataFrame:
    """Add long-basket counts to `short_pairs`, plus top-k candidates that co-occur only in long baskets."""
    longest_basket_id = long_df.agg(F.max("long_basket")).first()[0]
    cohorts = scratch.materialize(_assign_cohorts(long_df, longest_basket_id))
    other_baskets = lookup(
        long_df.filter(col("long_basket") != longest_basket_id),
        cohorts,
        ["item"],
        spread_by=["long_basket"],
    )
    masks = long_baskets.build_bitmasks(
        other_baskets.selectExpr("long_basket", "cohort AS item")
    )

    short_pairs = scratch.materialize(
        lookup_columns(scratch.materialize(short_pairs), cohorts, _PAIR, "left")
    )
    cohort_pairs = (
        short_pairs.select(*_COHORT_PAIR)
        .dropna()
        .union(cohorts.select("cohort", "cohort"))
        .distinct()
    )
    long_counts = long_baskets.with_long_basket_support(
        scratch.materialize(cohort_pairs), _COHORT_PAIR, masks
    )
    long_counts = scratch.materialize(
        long_counts.withColumn(
            "long", expr("long + (item_cohort & partner_cohort & 1)")
        )
    )
    total_counts = lookup(
        short_pairs, long_counts, _COHORT_PAIR, "left", spread_by=_PAIR
    )
    total_counts = total_counts.selectExpr(
        *_PAIR, "shared + coalesce(long, 0) AS shared"
    )

    item_counts = cohorts.join(items.selectExpr("code AS item", "baskets"), "item")
    frequencies = (
        item_counts.groupBy("cohort")
        .agg(F.min("baskets"), F.max("baskets"))
        .toDF("item", "fewest", "most")
    )
    intra_cohort = long_counts.filter(
        f"item_cohort = partner_cohort AND long >= {min_shared}"
    )
    overlaps = scratch.materialize(
        _find_candidate_overlaps(masks, frequencies, min_shared, limit).union(
            intra_cohort
        )
    )
    candidates = _symmetrize_pairs(
        total_counts.filter(f"shared >= {min_shared}")
    ).union(_rarest_partners(overlaps, cohorts, limit))
    return candidates.groupBy(*_PAIR).agg(F.max("shared").alias("shared"))


def _assign_cohorts(long_df: DataFrame, longest_basket_id: int | None) -> DataFrame:
    """Assign each `item` a `cohort` ID, which is odd if the item is in the longest basket."""
    fingerprints = long_df.groupBy("item").agg(
        set_fingerprint(["long_basket"]).alias("places"),
        count_if(col("long_basket") == longest_basket_id).alias("in_longest"),
    )
    cohort_ids = fingerprints.groupBy("places").agg(
        expr("min(2 * item + in_longest) AS cohort")
    )
    return lookup(fingerprints, cohort_ids, ["places"], spread_by=["item"]).select(
        "item", "cohort"
    )


def _find_candidate_overlaps(
    masks: DataFrame, frequencies: DataFrame, min_shared: int, limit: int
) -> DataFrame:
    """Count `shared` long baskets for cohort pairs that may yield a top-k partner, lower ID first.

    `frequencies` has the minimum (`fewest`) and maximum (`most`) basket count of each cohort's items.
    The upper bound covers all bitmask words, so a pair that is pruned in some words, and therefore
    undercounted, could not have reached the top k anyway.
    """
    in_longest_sql = "(item & partner_item & 1)"
    masks = scratch.materialize(
        lookup(masks, frequencies, ["item"], spread_by=["word"])
    )
    memberships = long_baskets.explode_bitmasks(masks)
    with_sizes = lookup(
        memberships,
        memberships.groupBy("word", "bit").count(),
        ["word", "bit"],
        spread_by=["item"],
    )
    grouped = with_sizes.selectExpr(
        *memberships.columns,
        f"pmod(hash(item, word, bit), count DIV {_FIRST_LOOK} + 1) AS look",
    )
    sampled_scores = (
        long_baskets.meetings(scratch.materialize(grouped), within=["look"])
        .groupBy(
            "item", "partner_item", "fewest", "most", "partner_fewest", "partner_most"
        )
        .agg(expr(f"max(met) + {in_longest_sql} AS shared"))
        .filter(f"shared >= {min_shared}")
        .selectExpr(
            "shared",
            "stack(2, item, most + partner_fewest, partner_item, partner_most + fewest)",
        )
        .toDF("shared", "item", "sizes")
        .selectExpr("item", "shared / (sizes - shared) AS bar")
    )
    lower_bounds = (
        top_per_key(sampled_scores, ["item"], [desc("bar")], limit)
        .filter(f"rank = {limit}")
        .drop("rank")
    )
    with_bounds = lookup(
        masks, scratch.materialize(lower_bounds), ["item"], "left", spread_by=["word"]
    ).fillna(0, ["bar"])
    return (
        long_baskets.meetings(
            scratch.materialize(long_baskets.explode_bitmasks(with_bounds))
        )
        .withColumn("at_most", expr(f"at_most + {in_longest_sql}"))
        .filter(f"at_most >= {min_shared}")
        .filter(
            "at_most / (fewest + partner_fewest - at_most) >= least(bar, partner_bar)"
        )
        .groupBy("item", "partner_item")
        .agg(expr(f"sum(met) + {in_longest_sql}"))
        .toDF(*_COHORT_PAIR, "shared")
    )


def _rarest_partners(overlaps: DataFrame, cohorts: DataFrame, limit: int) -> DataFrame:
    """Return the rarest partners for each item and `shared` long-basket count."""

    # Keep limit + 1 rows, because one of them may be the item itself.
    def select_rarest(df: DataFrame, *group_cols: str) -> DataFrame:
        return scratch.materialize(
            top_per_key(df, group_cols, ["partner"], limit + 1).drop("rank")
        )

    members = select_rarest(cohorts.toDF("partner", "partner_cohort"), "partner_cohort")
    directed = _symmetrize_pairs(
        overlaps.filter("item_cohort < partner_cohort"), _COHORT_PAIR
    ).union(
        overlaps.filter("item_cohort = partner_cohort").select(*_COHORT_PAIR, "shared")
    )
    candidates = lookup(
        directed, members, ["partner_cohort"], spread_by=["item_cohort"]
    )
    candidates = select_rarest(candidates, "item_cohort", "shared")
    item_pairs = lookup(
        cohorts.toDF("item", "item_cohort"),
        candidates,
        ["item_cohort"],
        spread_by=["item"],
    )
    return item_pairs.filter("item <> partner").select(*_PAIR, "shared")
