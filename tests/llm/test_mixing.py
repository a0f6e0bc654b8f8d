import math
from collections import Counter

import pytest

from playmart.llm import mixing, queries, recipe
from tests.llm.corpus import make_docs_from_texts, make_docs_from_rows
from tests.support import to_multiset, get_physical_plan


def compute_source_targets(spark, sources, **kwargs):
    weighted_df = spark.createDataFrame(
        sources, "source string, source_size long, weight double"
    )
    return dict(
        mixing.compute_sampling_rates(weighted_df, **kwargs)
        .select("source", "target")
        .collect()
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    sources = [
        ("a", 10, 3.0),
        ("b", 900, 1.0),
        ("c", 400, 2.0),
        ("d", 0, 3.0),
        (None, 90, None),
    ]
    targets = compute_source_targets(spark, sources, budget=1.5, max_repeats=2)
    assert targets == pytest.approx({"a": 20, "b": 1280, "c": 800, "d": 0, None: 0})
    assert compute_source_targets(spark, sources[:2], budget=5, max_repeats=2) == {
        "a": 20,
        "b": 1800,
    }


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = make_docs_from_rows(
        spark, *[(1, "x", source) for source in (None, "😀", "￿", "a", "B", "")]
    )
    weighted_df = mixing.with_cycling_weights(
        mixing.compute_source_sizes(docs_df), (3, 1, 2)
    )
    expected = {"": 3, "B": 1, "a": 2, "￿": 3, "😀": 1, None: 2}
    assert dict(weighted_df.select("source", "weight").collect()) == expected


def test_mix_follows_sampling_rates_regardless_of_partitioning(spark, no_broadcast):
    docs_df = make_docs_from_rows(
        spark, *[(i, "one two", "hot" if i % 4 else None) for i in range(8000)]
    )
    rates_df = mixing.compute_sampling_rates(
        mixing.with_weights(mixing.compute_source_sizes(docs_df), {"hot": 2, None: 3})
    )
    mixed_df = mixing.mix(docs_df, rates_df)
    copy_counts = to_multiset(mixed_df, "source", "doc_id")
    assert {(source, n) for (source, _), n in copy_counts.items()} == {
        ("hot", 1),
        (None, 2),
        (None, 3),
    }
    assert Counter(source for source, _ in copy_counts.elements()) == pytest.approx(
        {"hot": 3200, None: 4800}, 0.04
    )
    assert (
        to_multiset(mixing.mix(docs_df.repartition(7), rates_df))
        == to_multiset(mixed_df)
        != to_multiset(mixing.mix(docs_df, rates_df, seed=1))
    )
    assert mixed_df.columns == docs_df.columns and "Python" not in get_physical_plan(
        mixed_df
    )


def test_mix_upsamples_edge_case_rows(spark):
    rows = [
        (None, "a\x0bb c", None),
        (1, None, None),
        (2, "", None),
        *[(3, "x " * 300_000, None)] * 2,
    ]
    docs_df = make_docs_from_rows(spark, *rows)
    sizes_df = mixing.compute_source_sizes(docs_df)
    assert sizes_df.collect() == [(None, 600_002)]
    rates_df = mixing.compute_sampling_rates(
        mixing.with_weights(sizes_df, {}, default=1), budget=2
    )
    assert to_multiset(mixing.mix(docs_df, rates_df)) == to_multiset(
        docs_df.union(docs_df)
    )


@pytest.mark.parametrize("texts", [(), (None, "")])
def test_mix_is_empty_for_corpus_without_words(spark, texts):
    docs_df = make_docs_from_texts(spark, *texts)
    assert mixing.mix(docs_df, recipe.compute_mixing_rates(docs_df)).isEmpty()


def test_source_mix_query_meets_targets_within_tolerance(spark, sample_dir):
    mix_pdf = queries.source_mix(spark, sample_dir).toPandas()
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    assert mix_pdf.groupby("source").target.first().sum() == pytest.approx(
        1.5 * mix_pdf["size"].sum()
    )
    for _, source_pdf in mix_pdf.groupby("source"):
        assert source_pdf["size"].sum() == source_pdf.source_size.max()
        assert abs(source_pdf.taken.sum() - source_pdf.target.max()) <= 2 * math.sqrt(
            (source_pdf["size"] ** 2).sum()
        )
