"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from playmart.llm import queries, recipe
from playmart.llm.automaton import compile_matcher, compile_start_finder
from playmart.llm.secrets import RULES, Scanner, find_secrets
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_docs_from_texts,
    generate_text,
    make_docs_from_rows,
)

FRAGMENTS = (
    *"token TOKEN passwd password secret api_key ApiKey = = : ' \" AKIA ABCDEFGH12 abc 0123456789ab".split(),
    *"é 😀 . - ghp_ xoxb- eyJa .eyJb. ://u:p@ AIza sk_live_".split(),
    *(
        " ",
        " ",
        "\n",
        "Authorization: Bearer ",
        "-----BEGIN RSA PRIVATE KEY-----",
        " " * 300,
    ),
)


def find_secrets_by_backtracking(text):
    spans = []
    for rule_index, rule in enumerate(RULES):
        matches = re.finditer(f"{rule.context}(?P<value>{rule.value})", text, re.ASCII)
        spans += [
            (match.start(), rule_index, match.end())
            for match in matches
            if len(match["value"]) >= rule.least_length
        ]
    return [
        (RULES[rule_index].kind, start, end) for start, rule_index, end in sorted(spans)
    ]


def test_scanner_matches_backtracking_regex_on_random_texts():
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(4000)]
    actual = Scanner(RULES).scan([text.encode() for text in texts])
    assert actual == [find_secrets_by_backtracking(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == {
        rule.kind for rule in RULES
    }


def test_find_secrets_handles_edge_case_rows(spark):
    access_key = "AKIA" + "X" * 16
    long_text = generate_text(1, 800_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "token=token: abcdefg"),
        (4, f"{long_text} {access_key}"),
        *[(None, f"é😀{access_key}")] * 2,
    ]
    assert collect_sorted_by_id(find_secrets(make_docs_from_rows(spark, *rows))) == [
        *[(None, [("access", 2, 22)])] * 2,
        *[(doc_id, []) for doc_id in (1, 2, 3)],
        (4, [("access", len(long_text) + 1, len(long_text) + 21)]),
    ]
    assert find_secrets(make_docs_from_texts(spark)).isEmpty()


def test_equivalent_patterns_compile_to_same_minimal_dfa():
    assert len(compile_matcher("(a|b)*abb").moves) == 5
    assert (
        len(compile_matcher("(a|a{2}|aaa+)").moves)
        == len(compile_matcher("a+").moves)
        == 3
    )


def test_vectorized_dfa_states_match_sequential_scan():
    automaton = compile_start_finder(["a(bb)*c", "b{3}"])
    data = np.frombuffer(b"c" + b"b" * 900 + b"ac" + b"b" * 601 + b"a", np.uint8)
    state = 0
    assert automaton.states(data).tolist() == [
        state := automaton.moves[state, byte] for byte in data
    ]


@pytest.mark.parametrize("pattern", ["^a", r"a\b", "(a", "a+?", "é", "(?=a)"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_matcher(pattern)


def test_secret_scan_query_matches_backtracking_regex(spark, sample_dir):
    docs = collect_sorted_by_id(recipe.documents(spark, sample_dir))
    for doc, row in zip(
        docs, collect_sorted_by_id(queries.secret_scan(spark, sample_dir)), strict=True
    ):
        spans = [
            span
            for span in find_secrets_by_backtracking(doc.text)
            if span[0] in queries.BASE_SECRET_KINDS
        ]
        counts = [
            sum(span[0] == kind for span in spans) for kind in queries.BASE_SECRET_KINDS
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row == (
            doc.doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
