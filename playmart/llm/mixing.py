"""Resample a corpus to match target source weights. Only DataFrame functions are used.

    sizes = compute_source_sizes(docs)
    rates = compute_sampling_rates(with_weights(sizes, {"books": 3, "web": 1}), budget=1.5, max_repeats=2)
    mixed = mix(docs, rates)

Sizes use map-side aggregation and the rates are joined as a lookup table, so skew towards one
dominant source adds no cost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from playmart import scratch
from playmart.operators.joins import lookup
from playmart.operators.numbering import assign_sequential_ids


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def compute_source_sizes(docs: DataFrame, size_col: Column | None = None) -> DataFrame:
    """Sum `size_col` (word count by default) into `source_size` for each `source`, including null."""
    total = coalesce(F.sum(word_count() if size_col is None else size_col), lit(0))
    return scratch.materialize(docs.groupBy("source").agg(total.alias("source_size")))


def with_weights(
    sizes: DataFrame, weights: Mapping[str | None, float], default: float = 0
) -> DataFrame:
    """Add a `weight` column by looking up each source name in `weights`."""
    weight_cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return sizes.withColumn("weight", coalesce(*weight_cases, lit(float(default))))


def with_cycling_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a `weight` column by assigning `weights` round-robin to sources sorted by name, nulls last."""
    numbered = assign_sequential_ids(
        scratch.materialize(sizes.orderBy(asc_nulls_last("source"))), "place"
    )
    weight = lit([float(weight) for weight in weights])[col("place") % len(weights)]
    return numbered.select(*sizes.columns, weight.alias("weight"))


def compute_sampling_rates(
    weighted_sources: DataFrame, budget: float = 1.0, max_repeats: float = 4.0
) -> DataFrame:
    """Compute each source's `target` size and the sampling `rate` needed to reach it.

    `budget` times the total size is allocated by weight. Targets are capped at `max_repeats` times the
    source size, and the excess is redistributed until none remains or all sources are capped. A source
    with zero size, or a null or non-positive weight, gets a target and rate of 0.
    """
    weight = greatest("weight", lit(0.0))
    max_size = col("source_size") * float(max_repeats)
    with scratch.temporary_folder(weighted_sources.sparkSession) as scratch_dir:
        sources = scratch.materialize(
            weighted_sources.select("source", "source_size", "weight"), scratch_dir
        )
        size_per_weight = 0.0
        while True:
            is_capped = weight * size_per_weight > max_size
            remaining_budget = F.sum("source_size") * float(budget) - F.sum(
                when(is_capped, max_size).otherwise(0)
            )
            next_size_per_weight = sources.agg(
                try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
            ).first()[0]
            if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
                break
            size_per_weight = next_size_per_weight
        targets = sources.withColumn(
            "target", least(weight * size_per_weight, max_size)
        )
        return scratch.materialize(
            targets.withColumn(
                "rate", expr("ifnull(try_divide(target, source_size), 0)")
            )
        )


def sample_copy_counts(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row as a `doc` struct with its `source_size`, `target` and sampled number of `copies`.

    `copies` is floor(rate), plus one with probability equal to the rate's fractional part. Sampling hashes
    the seed, id and text, so it is deterministic across reruns and task retries, and duplicate rows get
    the same count. Sources missing from `rates` get 0 copies.
    """
    join_key = struct("source").alias("key")
    uniform_draw = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 11
    ) / float(2**53)
    keyed_docs = docs.select(
        struct("*").alias("doc"), join_key, uniform_draw.alias("draw")
    )
    docs_with_rates = lookup(
        keyed_docs,
        rates.select(join_key, "source_size", "target", "rate"),
        ["key"],
        "left",
        spread_by=["draw"],
    )
    copies_sql = (
        "ifnull(floor(rate) + IF(draw < rate - floor(rate), 1, 0), 0) AS copies"
    )
    return docs_with_rates.selectExpr("doc", "source_size", "target", copies_sql)


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row, unchanged, by its count from `sample_copy_counts`. Null and empty texts are sampled too."""
    copy_counts = sample_copy_counts(docs, rates, seed)
    return copy_counts.select(
        "doc", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("doc.*")
