"""Compare operators that prune candidate pairs with brute-force all-pairs results."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from math import prod

import numpy as np
import pytest

from playmart.operators import cooccurrence
from playmart.operators.cooccurrence import closest_partners
from playmart.operators.edit_distance import fuzzy_join
from playmart.operators.itemsets import frequent_pairs_and_triples
from playmart.operators.set_similarity import find_candidate_pairs, similar_sets
from tests.support import to_multiset, edit_distance


@pytest.fixture(scope="module")
def baskets():
    """Many small baskets, most containing item 0, plus a few large baskets covering many of the items."""
    rng = random.Random(3)
    small_baskets = [
        {0, *rng.sample(range(25), rng.randint(1, 5))} - {rng.randrange(3)}
        for _ in range(120)
    ]
    return [
        *small_baskets,
        *[set(rng.sample(range(60), size)) for size in (12, 15, 30, 45, 60)],
    ]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "owner bigint, item int")


@pytest.mark.parametrize("longest_short", [0, 4, 10, 100])
def test_closest_partners_are_exact_for_any_basket_size_threshold(
    spark, baskets, longest_short
):
    baskets_by_item = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            baskets_by_item[item].add(basket_id)
    expected = []
    for item, item_baskets in baskets_by_item.items():
        scored = [
            (
                -len(item_baskets & partner_baskets)
                / len(item_baskets | partner_baskets),
                partner,
                len(item_baskets & partner_baskets),
            )
            for partner, partner_baskets in baskets_by_item.items()
            if partner != item and len(item_baskets & partner_baskets) >= 2
        ]
        expected += [
            (item, p, n, -score, rank)
            for rank, (score, p, n) in enumerate(sorted(scored)[:3], 1)
        ]
    actual_df = closest_partners(
        make_basket_items_df(spark, baskets), ["owner"], 3, 2, longest_short
    )
    assert to_multiset(
        actual_df, "item", "partner", "shared", "similarity", "rank"
    ) == Counter(expected)


def test_closest_partners_avoids_pair_explosion_for_baskets_with_all_items(spark):
    basket_items_df = spark.range(100_000).selectExpr(
        "id % 2 AS owner", "id DIV 2 AS item"
    )
    actual_df = closest_partners(basket_items_df, ["owner"], 2, 2)
    assert to_multiset(actual_df, "partner") == Counter(
        {(0,): 49_999, (1,): 49_999, (2,): 2}
    )


def test_overlapping_large_baskets_yield_exact_partners_from_few_candidates(
    spark, monkeypatch
):
    rng = random.Random(7)
    original_rarest_partners = cooccurrence._rarest_partners
    candidate_counts = []
    baskets = [rng.sample(range(2000), 1000) for _ in range(30)]

    def record_candidate_count(overlaps_df, *args):
        candidate_counts.append(overlaps_df.count())
        return original_rarest_partners(overlaps_df, *args)

    monkeypatch.setattr(cooccurrence, "_rarest_partners", record_candidate_count)
    actual_df = closest_partners(make_basket_items_df(spark, baskets), ["owner"], 10, 2)
    incidence_matrix = np.array(
        [np.bincount(basket, minlength=2000) for basket in baskets], float
    )
    pair_counts = incidence_matrix.T @ incidence_matrix
    item_counts = incidence_matrix.sum(axis=0)
    similarity = (
        pair_counts
        / (item_counts[:, None] + item_counts - pair_counts)
        * (1 - np.eye(2000))
    )
    top_partners = np.argsort(-similarity, axis=1, kind="stable")[:, :10]
    assert to_multiset(actual_df, "item", "partner") == Counter(
        (item, partner) for item in range(2000) for partner in top_partners[item]
    )
    assert candidate_counts[0] < sum(len(basket) ** 2 for basket in baskets) / 100


@pytest.mark.parametrize("longest_short", [0, 4, 10, 50, 100])
def test_frequent_itemsets_are_exact_for_any_basket_size_threshold(
    spark, baskets, longest_short
):
    counts = Counter(
        itemset
        for basket in baskets
        for n in (1, 2, 3)
        for itemset in combinations(sorted(basket), n)
    )
    support = {itemset: count / len(baskets) for itemset, count in counts.items()}
    expected = {
        itemset: pytest.approx(
            (
                count,
                support[itemset],
                support[itemset] / prod(support[item,] for item in itemset),
            )
        )
        for itemset, count in counts.items()
        if len(itemset) > 1 and count * 40 >= len(baskets)
    }
    actual = frequent_pairs_and_triples(
        make_basket_items_df(spark, baskets), ["owner"], 2, 40, longest_short
    ).collect()
    assert len(actual) == len(expected)
    assert {tuple(row[0]): tuple(row[1:]) for row in actual} == expected


@pytest.mark.parametrize(("threshold", "min_size"), [(0.5, 10), (0.5, 2), (0.75, 4)])
def test_similar_sets_match_brute_force(spark, threshold, min_size):
    rng = random.Random(5)
    sets = [
        set(range(10)),
        set(range(20)),
        set(range(16)),
        set(range(32)),
        *[set(range(50, 65))] * 3,
    ]
    for size in (3, 8, 12, 17, 31, 64, 150):
        item_pool = rng.sample(range(300), size * 2)
        sets += [
            {0, *rng.sample(item_pool, rng.randint(size * 3 // 4, size * 2))}
            for _ in range(14)
        ]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= min_size and len(a & b) >= threshold * len(a | b)
    ]
    assert to_multiset(
        similar_sets(make_basket_items_df(spark, sets), threshold, min_size)
    ) == Counter(expected)


def test_sets_sampled_from_small_item_pool_yield_few_candidate_pairs(spark):
    rng = random.Random(9)
    members_df = make_basket_items_df(
        spark, [rng.sample(range(200), 12) for _ in range(4000)]
    ).toDF("set_id", "item")
    assert find_candidate_pairs(members_df, 0.5).count() < 25_000


@pytest.mark.parametrize("crowded_block", [0, 3, 1000])
def test_fuzzy_join_matches_brute_force_for_any_block_size_threshold(
    spark, crowded_block
):
    rng = random.Random(11)

    def make_random_string():
        return "".join(rng.choices("abé😀 ", k=rng.choice([0, 1, 2, 3, 6, 9])))

    def apply_random_edits(pair):
        strings = list(pair)
        for _ in range(rng.randint(1, 3)):
            i = rng.randrange(2)
            pos = rng.randint(0, len(strings[i]))
            strings[i] = (
                strings[i][:pos]
                + rng.choice(["", "a", "😁"])
                + strings[i][pos + rng.randrange(2) :]
            )
        return tuple(strings)

    targets = sorted({(make_random_string(), make_random_string()) for _ in range(90)})
    probes = sorted({apply_random_edits(pair) for pair in targets * 3})
    distances = (
        (*p, *t, sum(map(edit_distance, p, t))) for p in probes for t in targets
    )
    actual_df = fuzzy_join(
        spark.createDataFrame(probes, "a string, b string"),
        spark.createDataFrame(targets, "c string, d string"),
        ("a", "b"),
        ("c", "d"),
        crowded_block,
    )
    assert to_multiset(actual_df) == Counter(row for row in distances if row[-1] <= 2)
