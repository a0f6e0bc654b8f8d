import math
from collections import Counter

import numpy as np
import pytest

from playmart.llm import fingerprints
from playmart.llm.fingerprints import (
    ENTROPY_SCORES,
    WINDOW_BYTES,
    fingerprint,
    fingerprint_similarity,
    compute_rarity_ranks,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_docs_from_texts,
    generate_text,
    make_docs_from_rows,
)


def compute_reference_entropy(window):
    bits = -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )
    return ENTROPY_SCORES * bits / math.log2(len(window))


def compute_similarities(spark, *pairs):
    rarity_ranks = compute_rarity_ranks(
        make_docs_from_texts(spark, generate_text(0, 5000))
    )
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "no int, a string, b string"
    )
    return [
        row[1]
        for row in collect_sorted_by_id(
            pairs_df.select(
                "no",
                fingerprint_similarity(
                    *[fingerprint(column, rarity_ranks) for column in "ab"]
                ),
            )
        )
    ]


def test_rolling_entropy_matches_reference():
    data = (generate_text(1, 11_000) + "a" * 50 + "é😀" * 9).encode() + bytes(
        range(256)
    )
    expected = [
        compute_reference_entropy(data[offset : offset + WINDOW_BYTES])
        for offset in range(len(data) - WINDOW_BYTES + 1)
    ]
    assert (
        np.abs(
            fingerprints.entropy_scores(np.frombuffer(data, np.uint8)) - expected
        ).max()
        < 1.1
    )


def test_most_frequent_entropy_ranks_last(spark):
    assert (
        compute_rarity_ranks(
            make_docs_from_texts(spark, "a" * 9000, generate_text(1, 500), None, "")
        )[0]
        == ENTROPY_SCORES
    )
    assert compute_rarity_ranks(make_docs_from_texts(spark)) == list(
        range(ENTROPY_SCORES, -1, -1)
    )


def test_similarity_is_proportional_to_overlap(spark):
    text = generate_text(1, 500)
    other_text = generate_text(2, 500)
    long_text = generate_text(3, 200_000)
    midpoint = len(text) // 2
    prefix_len = len(long_text) * 3 // 4
    pairs = [
        (text, text),
        (text, other_text),
        (text, text[midpoint:] + text[:midpoint]),
        (text, text[:midpoint] + other_text[:midpoint]),
    ]
    pairs += [
        (long_text, long_text[:prefix_len] + generate_text(4, 50_000)),
        (long_text, other_text),
        (text, text + long_text),
        (text + long_text, text),
    ]
    similarities = compute_similarities(spark, *pairs)
    assert similarities == pytest.approx([1, 0, 1, 0.5, 0.75, 0, 0, 0], abs=0.08)
    assert similarities[0] == 1 and similarities[-1] == similarities[-2] > 0


def test_null_empty_and_short_texts(spark):
    pairs = [
        (None, ""),
        ("", "a"),
        ("a", "a"),
        ("a", "b"),
        ("a", "a\0"),
        ("a" * 99, "b" * 99),
    ]
    assert compute_similarities(spark, *pairs) == [1, 0, 1, 0, 0, 0]


def test_fingerprint_depends_only_on_text(spark):
    text = generate_text(1, 2000)
    docs_df = make_docs_from_rows(
        spark,
        *[
            (None, doc_text)
            for i in range(9)
            for doc_text in (generate_text(i, i), text)
        ],
    )
    digests = docs_df.select(
        "text", fingerprint("text", compute_rarity_ranks(docs_df))
    ).collect()
    assert len({digest for doc_text, digest in digests if doc_text == text}) == 1
