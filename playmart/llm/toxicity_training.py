"""Train a toxicity lexicon from labelled documents in any language.

Spark counts the toxic and clean examples for every word and word stem. Terms that are likely toxic
are added to the seed lexicon with an initial weight. Logistic regression then refines all weights and
down-weights words that only co-occur with toxic terms. Throughout, a group of near-duplicates counts
as one example, since repeated text adds no evidence about its words.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, xxhash64

from playmart import scratch
from playmart.llm.batches import CHUNK_BYTES, iter_chunk_slices, iter_strings
from playmart.llm.near_duplicates import find_near_duplicates
from playmart.llm.toxicity import (
    ENGLISH_LEXICON,
    LOGIT_PER_LOAD,
    CharacterFoldingTable,
    Lexicon,
    LexiconMatcher,
    loads_to_probabilities,
)
from playmart.operators.joins import lookup
from playmart.operators.sizing import repartition_if_small

# Prior: about one term in 3,000 is toxic, and 80% of the examples containing such a term are toxic.
_PRIOR_LOGIT = -8.0
_TOXIC_TERM_PRECISION = 0.8
_CONFIDENT_TERM_WEIGHT = 1.8
_MIN_TERM_WEIGHT = _CONFIDENT_TERM_WEIGHT / 20

_STEM_LENGTHS = (3, 8)
_MIN_WORDS_PER_STEM = 3

_FIT_STEPS = 200
_REGULARIZATION_STRENGTH = 4.0


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = ENGLISH_LEXICON,
    max_examples: int = 100_000,
) -> Lexicon:
    """Extend and reweight a seed lexicon to predict the binary `toxic` column of `labels`.

    At most `max_examples` labelled ids are sampled by hash; their texts bound the data broadcast and
    collected. Every likely toxic term is added. Null ids and labels are ignored, an id with conflicting
    labels is treated as toxic, and exact or near-duplicates within a class count as one example. The seed
    lexicon is returned unchanged unless both classes are present. Learned terms are character-folded.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
    )
    with scratch.temporary_folder(docs.sparkSession) as temp_dir:
        # Different texts can share an id, so derive a new id from the text hash.
        examples = scratch.materialize(
            examples.distinct().withColumn("doc_id", xxhash64("text")), temp_dir
        )
        if not examples.agg(F.min("toxic") < F.max("toxic")).first()[0]:
            return seed_lexicon
        examples = repartition_if_small(examples)
        votes = _compute_votes(examples)
        toxic_rate = votes.agg(expr("sum(vote * int(toxic)) / sum(vote)")).first()[0]
        examples = examples.join(broadcast(votes), ["doc_id", "toxic"])
        initial = Lexicon(
            {
                **seed_lexicon.weights,
                **_estimate_initial_weights(examples, toxic_rate, seed_lexicon),
            },
            seed_lexicon.exceptions,
        )
        fitted_weights = zip(
            initial.weights, _fit_weights(examples, initial).round(3).tolist()
        )
    return Lexicon(dict(fitted_weights), seed_lexicon.exceptions)


@scratch.tidy
def _compute_votes(examples: DataFrame) -> DataFrame:
    """Compute a sample weight (`vote`) per `doc_id` and class: 1 / its near-duplicate group's size in that class."""
    components = find_near_duplicates(examples).select("doc_id", "component_id")
    members = examples.select("doc_id", "toxic").join(components, "doc_id")
    group_sizes = scratch.materialize(members.groupBy("component_id", "toxic").count())
    members_with_size = lookup(
        members, group_sizes, ["component_id", "toxic"], spread_by=["doc_id"]
    )
    return members_with_size.selectExpr("doc_id", "toxic", "1 / count AS vote")


def _word_counts(examples: DataFrame) -> DataFrame:
    """Compute each folded word's vote-weighted document frequency in the `toxic` and `clean` classes."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding = CharacterFoldingTable()
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"], 4 * CHUNK_BYTES)
        ):
            doc_frequencies = defaultdict(Counter)
            for text, label, vote in zip(
                iter_strings(chunk["text"]),
                chunk["toxic"].to_pylist(),
                chunk["vote"].to_pylist(),
            ):
                doc_frequencies[label, vote].update(set(folding.words(text)))
            for (label, vote), counts in doc_frequencies.items():
                words = pa.array(counts.keys(), pa.string())
                weighted_counts = vote * np.fromiter(counts.values(), np.int64)
                yield pa.record_batch(
                    {
                        "word": words,
                        "toxic": weighted_counts * label,
                        "clean": weighted_counts * (not label),
                    }
                )

    partial_counts = examples.mapInArrow(
        count_words, "word string, toxic double, clean double"
    )
    # Round so that floating-point summation order cannot decide a tie.
    return partial_counts.groupBy("word").agg(
        *[F.round(F.sum(name), 9).alias(name) for name in ("toxic", "clean")]
    )


def _estimate_initial_weights(
    examples: DataFrame, toxic_rate: float, seed_lexicon: Lexicon
) -> dict[str, float]:
    """Weight each word or stem by its probability of being toxic, discounted by its share of clean examples."""
    min_length, max_length = _STEM_LENGTHS
    stem_lengths_sql = (
        f"filter(sequence({min_length}, {max_length}), n -> n <= length(word))"
    )
    terms = (
        _word_counts(examples)
        .selectExpr(
            "*",
            f"explode(array_append(transform({stem_lengths_sql}, n -> left(word, n) || '*'), word)) AS term",
        )
        .groupBy("term")
        .agg(
            *map(
                expr,
                (
                    "sum(toxic) AS toxic",
                    "sum(clean) AS clean",
                    "count_if(toxic > clean) AS words",
                ),
            )
        )
        .filter(f"words >= {_MIN_WORDS_PER_STEM} OR NOT endswith(term, '*')")
    )
    log_odds = (
        _PRIOR_LOGIT
        + col("toxic") * math.log(_TOXIC_TERM_PRECISION / toxic_rate)
        + col("clean") * math.log((1 - _TOXIC_TERM_PRECISION) / (1 - toxic_rate))
    )
    weight = (
        _CONFIDENT_TERM_WEIGHT
        * expr("pow(toxic / (toxic + clean), 2)")
        / (1 + exp(-log_odds))
    )
    weights = dict(
        sorted(
            terms.filter(weight >= _MIN_TERM_WEIGHT).select("term", weight).collect()
        )
    )

    # Matching uses the longest entry, so a rare word must not mask a higher seed or stem weight.
    folding = CharacterFoldingTable()
    seed_weights = {
        " ".join(folding.words(term)) + "*" * term.endswith("*"): w
        for term, w in seed_lexicon.weights.items()
    }

    def get_max_matching_weight(term: str) -> float:
        patterns = [term, *(f"{term[:length]}*" for length in range(1, len(term) + 1))]
        return max(
            weight_map.get(pattern, 0)
            for pattern in patterns
            for weight_map in (weights, seed_weights)
        )

    return {term: get_max_matching_weight(term) for term in weights}


def _fit_weights(examples: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Fit non-negative logistic regression weights, L2-regularized towards the lexicon's current weights."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(lexicon)
        for batch in batches:
            matches = [matcher.densities(text) for text in iter_strings(batch["text"])]
            term_indices = pa.array(
                [list(doc_matches) for doc_matches in matches], pa.list_(pa.int32())
            )
            densities = pa.array(
                [list(doc_matches.values()) for doc_matches in matches],
                pa.list_(pa.float32()),
            )
            yield batch.select(["toxic", "vote"]).append_column(
                "terms", term_indices
            ).append_column("densities", densities)

    features = examples.mapInArrow(
        extract_features,
        "toxic boolean, vote double, terms array<int>, densities array<float>",
    )
    table = features.filter("size(terms) > 0").toArrow().combine_chunks()
    labels = table["toxic"].to_numpy()
    row_indices = pc.list_parent_indices(table["terms"]).to_numpy()
    term_indices, densities = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "densities")
    )
    votes = table["vote"].to_numpy()

    initial_weights = np.array(list(lexicon.weights.values()), float)
    weights = initial_weights.copy()
    squared_gradient_sum = np.ones(len(initial_weights))
    for _ in range(_FIT_STEPS):
        errors = votes * (
            loads_to_probabilities(
                np.bincount(row_indices, densities * weights[term_indices], len(labels))
            )
            - labels
        )
        gradient = LOGIT_PER_LOAD * np.bincount(
            term_indices, densities * errors[row_indices], len(initial_weights)
        )
        gradient += _REGULARIZATION_STRENGTH * (weights - initial_weights)
        # AdaGrad: each term's learning rate decays with its accumulated squared gradients.
        squared_gradient_sum += gradient**2
        weights = np.maximum(
            weights - 0.3 * gradient / np.sqrt(squared_gradient_sum), 0
        )
    return weights
