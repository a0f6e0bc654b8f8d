r"""Format conversations as training text with round-trip validation, using only DataFrame functions.

    conversation = turn*
    turn         = "<|im_start|>" role "\n" text "<|im_end|>\n"

Neither role nor text may contain a control token (anything of the form `<|word|>`), or a speaker could
inject turns. Each turn is therefore rendered, parsed and compared with its source, moving to the next
escaping step until the two match:

0. No escaping, which is enough for nearly all text.
1. Control tokens get a backslash, as in `<\|im_end|>`, and a line break in a role becomes `<|newline|>`.
2. Text that already looks escaped gets one more backslash. This step always succeeds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    format_string,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from playmart import scratch
from playmart.operators.joins import lookup
from playmart.operators.numbering import assign_sequential_ids

TURNS_PER_PART = 1000

START = "<|im_start|>"
END = "<|im_end|>\n"
NEWLINE = "<|newline|>"

_CONTROL_TOKEN_SUFFIX = r"\|\w++\|>"
_PLAIN_BRACKET = rf"<(?!{_CONTROL_TOKEN_SUFFIX})"
_TURN_PATTERN = (
    rf"\G{re.escape(START)}((?:[^<\n]++|{re.escape(NEWLINE)}|{_PLAIN_BRACKET})*+)\n"
    rf"((?:[^<]++|{_PLAIN_BRACKET})*+){re.escape(END)}"
)
_ESCAPE_PATTERNS_BY_STEP = {
    1: rf"<(?={_CONTROL_TOKEN_SUFFIX})",
    2: rf"<(?=\\*+{_CONTROL_TOKEN_SUFFIX})",
}


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of (`conv_id`, `turn`, `role`, `text`) as one `text` per `conv_id` and `part`.

    `loss_spans` holds the offsets of `loss_role` messages, excluding control tokens: `start` and `end` in
    code points, `start_byte` and `end_byte` in UTF-8 bytes, with exclusive ends. `escaped_turns` counts the
    turns that needed escaping. The full text is parsed again, and the job fails if it does not round-trip.

    Rows are ordered by turn (nulls last), role and text. Null roles and texts are treated as empty,
    duplicate rows become repeated turns, and rows with a null `conv_id` form one conversation. A
    conversation of at most `part_turns` rows is returned as part 0 with `whole` set to true. Longer ones are
    split evenly into parts of at most that size, regardless of their turn numbers. The parts are rendered
    by different tasks, and their texts concatenate to the full conversation.
    """
    source = struct(*[coalesce(name, lit("")).alias(name) for name in ("role", "text")])
    df = _assign_parts(
        turns.select("conv_id", "turn", source.alias("source")), part_turns
    )
    df = _with_loss_spans(
        _with_escaped_turns(df.repartition("conv_id", "part")), loss_role
    )
    conversations = df.groupBy("conv_id", "part", "whole").agg(
        sort_array(collect_list(struct("place", "rendered", "source"))).alias("turns"),
        sort_array(collect_list("loss_span")).alias("loss_spans"),
        count_if(col("safe") != col("source")).alias("escaped_turns"),
    )
    text = array_join("turns.rendered", "")
    parse_error = raise_error(
        format_string("conversation %s does not parse back", "conv_id")
    )
    validated = when(parse_turns(text) == col("turns.source"), text).otherwise(
        parse_error
    )
    return conversations.select(
        "conv_id",
        "part",
        "whole",
        validated.alias("text"),
        "loss_spans",
        "escaped_turns",
    )


def parse_turns(text: Column) -> Column:
    """Parse the unescaped `role` and `text` of each turn, stopping at the first syntax error."""
    roles, contents = (
        regexp_extract_all(text, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        contents,
        lambda role, content: _make_turn(
            _unescape(replace(role, lit(NEWLINE), lit("\n"))), _unescape(content)
        ),
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text covered by each span of the loss mask."""

    def extract_span(data: Column, span: Column) -> Column:
        return _unescape(
            substring(data, span.start_byte + 1, span.end_byte - span.start_byte).cast(
                "string"
            )
        )

    # Bind the bytes to a lambda variable to avoid copying them for every span.
    texts = transform(
        array(text.cast("binary")),
        lambda data: transform(loss_spans, lambda span: extract_span(data, span)),
    )
    return texts[0]


def _assign_parts(df: DataFrame, part_turns: int) -> DataFrame:
    """Add each row's `part`. Long conversations are ranked by a range-partitioned sort to spread each across tasks."""
    keyed = df.withColumn("key", struct("conv_id"))
    oversized = scratch.materialize(
        keyed.groupBy("key").count().filter(col("count") > part_turns)
    )
    unsplit_exprs = [*df.columns, "0L AS part", "true AS whole"]
    if oversized.isEmpty():
        return df.selectExpr(*unsplit_exprs)
    with_counts = lookup(
        keyed, oversized, ["key"], "left", spread_by=["turn", "source"]
    )
    ordered = with_counts.filter("count IS NOT NULL").orderBy(
        "key", asc_nulls_last("turn"), "source"
    )
    ranked = assign_sequential_ids(scratch.materialize(ordered), "rank")
    min_ranks = scratch.materialize(
        ranked.groupBy("key").agg(F.min("rank").alias("first"))
    )
    with_min_rank = lookup(ranked, min_ranks, ["key"], spread_by=["rank"])
    part_expr = f"(rank - first) DIV ceil(count / ceil(count / {part_turns})) AS part"
    parts = with_min_rank.selectExpr(*df.columns, part_expr, "false AS whole")
    return with_counts.filter("count IS NULL").selectExpr(*unsplit_exprs).union(parts)


def _make_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\(?=\\*+{_CONTROL_TOKEN_SUFFIX})", "<")


def _escape(turn: Column, step: int) -> Column:
    role, text = (
        regexp_replace(turn[name], _ESCAPE_PATTERNS_BY_STEP[step], r"<\\")
        for name in ("role", "text")
    )
    return _make_turn(replace(role, lit("\n"), lit(NEWLINE)), text)


def _render(turn: Column) -> Column:
    return concat(lit(START), turn["role"], lit("\n"), turn["text"], lit(END))


def _with_escaped_turns(df: DataFrame) -> DataFrame:
    """Add `safe`, the least escaped form of each turn that round-trips, and its `rendered` text."""
    source = col("source")
    candidates = [source, _escape(source, 1)]
    valid = [
        when(parse_turns(_render(candidate)) == array(source), candidate)
        for candidate in candidates
    ]
    safe = coalesce(*valid, _escape(source, 2))
    return df.withColumn("safe", safe).withColumn("rendered", _render(col("safe")))


def _with_loss_spans(df: DataFrame, loss_role: str) -> DataFrame:
    """Add `place`, each turn's row number within its conversation part, and a `loss_span` for `loss_role` turns."""
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("turn"), "source"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bounds = []
    for suffix, length_fn in (("", length), ("_byte", octet_length)):
        end = F.sum(length_fn("rendered")).over(cumulative_window) - len(END)
        bounds += [
            (end - length_fn("safe.text")).alias(f"start{suffix}"),
            end.alias(f"end{suffix}"),
        ]
    span = when(col("source.role") == loss_role, struct(*bounds))
    return df.select(
        "*", row_number().over(turn_window).alias("place"), span.alias("loss_span")
    )
