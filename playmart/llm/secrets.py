"""Detect credentials in text using a single deterministic finite automaton (DFA) for all rules.

One reverse pass over the bytes marks every offset where a match of any rule starts. Only the matches
themselves are rescanned, to find their ends. There is no backtracking, so the cost per byte is
independent of both the number of rules and the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.automaton import compile_matcher, compile_start_finder
from playmart.llm.batches import lengths_to_offsets, iter_chunk_slices, to_utf8_bytes


@dataclass(frozen=True)
class Rule:
    """A detection rule: a `value` of at least `least_length` bytes after the longest match of `context`.

    A leading `(?i)` in the context also applies to the value.
    """

    kind: str
    value: str
    least_length: int = 1
    context: str = ""

    @property
    def pattern(self) -> str:
        return f"{self.context}({self.value})" if self.context else self.value


# Published formats of common credentials. Lengths are mostly checked after matching, because
# each counted repetition multiplies the number of states in the combined DFA.
RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        context=r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*KEY-----)?",
    ),
    Rule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 36),
    Rule(
        "bearer",
        r"[A-Za-z0-9+/_.~=-]+",
        16,
        context=r"(?i)authorization: *(bearer|basic) +",
    ),
    Rule("url_login", r"://[^\s:/@]+:[^\s/@]+@"),
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's `doc_id` and `spans`: the `kind`, `start` and `end` of every secret.

    Each rule finds its leftmost-longest, non-overlapping matches, then drops those whose value is too
    short. A span covers the context and value, in code point offsets with an exclusive end. Spans are
    ordered by start, then by rule, and spans from different rules may overlap. Null and empty texts have
    no spans. Texts are never truncated, and duplicate rows and null ids are preserved.
    """
    scanner = Scanner(rules)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        ):
            spans = pa.array(scanner.scan(to_utf8_bytes(rows["text"])), _SPANS_TYPE)
            yield pa.record_batch({"doc_id": rows["doc_id"], "spans": spans})

    texts = docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
    return texts.mapInArrow(
        scan_batches,
        "doc_id long, spans array<struct<kind: string, start: long, end: long>>",
    )


class Scanner:
    """Scans text for secrets using rules compiled to DFAs."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = tuple(rules)
        self.combined = compile_start_finder([rule.pattern for rule in rules])
        self.wholes = [compile_matcher(rule.pattern) for rule in rules]
        self.contexts = [compile_matcher(rule.context) for rule in rules]

    def scan(self, texts: Sequence[bytes]) -> list[list[tuple[str, int, int]]]:
        """Return the (kind, start, end) spans found in each UTF-8 text."""
        states = self.combined.states(np.frombuffer(b"".join(texts), np.uint8)[::-1])[
            ::-1
        ]
        starts = np.flatnonzero((self.combined.accepts > 0)[states])
        rule_masks = self.combined.accepts[states[starts]]
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        split_indices = np.searchsorted(starts, text_offsets).tolist()
        return [
            (
                self._spans(text, starts[lo:hi] - offset, rule_masks[lo:hi])
                if lo < hi
                else []
            )
            for text, offset, lo, hi in zip(
                texts, text_offsets, split_indices, split_indices[1:]
            )
        ]

    def _spans(
        self, text: bytes, starts: np.ndarray, rule_masks: np.ndarray
    ) -> list[tuple[str, int, int]]:
        matches = []
        for rule_idx, rule in enumerate(self.rules):
            prev_end = 0
            for start in starts[(rule_masks >> rule_idx) & 1 == 1].tolist():
                # A candidate start is a false positive if its match crossed into the next text in the batch.
                if start >= prev_end and (
                    end := self.wholes[rule_idx].longest_match(text, start)
                ):
                    prev_end = end
                    if (
                        end - self.contexts[rule_idx].longest_match(text, start)
                        >= rule.least_length
                    ):
                        matches.append((start, rule_idx, end))
        char_offsets = lengths_to_offsets(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        return [
            (self.rules[idx].kind, *char_offsets[[start, end]].tolist())
            for start, idx, end in sorted(matches)
        ]
