"""Licence detection using an exact set-similarity join between text blocks and templates.

A block matches a template if it contains a minimum fraction of the template's distinct tokens. Blocks are
sized per template and overlap by 50%, so any template-length passage is fully contained in some block.

The join is PPJoin (Xiao et al., 2008) adapted to containment. Tokens are sorted by corpus frequency,
rarest first. Three filters prune candidates, with no false negatives, before the overlap is computed:

- prefix: a block must contain one of the template's k + 1 rarest tokens, where k tokens may be missing;
- length: it must contain enough tokens from the combined template vocabulary to reach the minimum overlap;
- position: enough of its sorted tokens must remain from the matched prefix token onwards.

Only DataFrame functions are used. The templates are broadcast, and no text is shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_union,
    broadcast,
    col,
    collect_set,
    count_if,
    create_map,
    exists,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from playmart.llm.license_templates import (
    ADOPTED_CLAUSES,
    COMMON_NAMES,
    TEMPLATES,
    Template,
)

# A word consists of ASCII alphanumerics and any non-ASCII characters. Separators are listed individually
# because Java matches such a character class with a lookup table, several times faster than with ranges.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Split texts into chunks of this many words to keep row size bounded regardless of text length.
_CHUNK_WORDS = 1024

_INDEX_DDL = (
    "token string, template_no int, label string, stride int, needed int, "
    "tokens array<string>, phrase array<string>"
)


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, percent: int = 80
) -> DataFrame:
    """Find blocks containing at least `percent` of a template's tokens, and occurrences of verbatim templates.

    Returns `doc_id`, `text_hash`, `template_no`, `label`, `start_word`, `end_word` and `containment`.
    Matching is case-insensitive; word offsets are zero-based and end-exclusive. Null and empty texts produce
    no rows. Results are deduplicated, and `text_hash` distinguishes texts with a duplicate or null id.
    """
    token_order = _sort_by_frequency(
        docs, {word for template in templates for word in _tokenize_template(template)}
    )
    index_rows = [
        row
        for template_no, template in enumerate(templates)
        for row in _build_prefix_rows(template_no, template, token_order, percent)
    ]
    chunk_overlap = max((row["stride"] for row in index_rows), default=1)
    chunk_stride = max(_CHUNK_WORDS, chunk_overlap)

    tokens = _split_into_chunks(docs, chunk_stride, chunk_overlap).select(
        "*", posexplode("stretch").alias("place", "token")
    )
    prefix_matches = tokens.join(
        broadcast(_build_index_table(docs.sparkSession, index_rows)), "token"
    )
    candidate_blocks = (
        prefix_matches.withColumn(
            "start",
            expr(
                "explode(array(place - place % stride, place - place % stride - stride))"
            ),
        )
        .filter(col("start").between(0, chunk_stride - 1))
        .withColumn("block", expr("slice(stretch, start + 1, 2 * stride)"))
        .withColumn(
            "ordered", array_intersect(split(lit(" ".join(token_order)), " "), "block")
        )
    )
    matched_blocks = (
        candidate_blocks.filter("size(ordered) >= needed")
        .filter("size(ordered) - array_position(ordered, token) + 1 >= needed")
        .withColumn("common", size(array_intersect("tokens", "block")))
        .filter("common >= needed")
    )
    phrase_offsets_sql = "filter(sequence(0, stride - 1), at -> slice(block, at + 1, size(phrase)) = phrase)"
    matches = matched_blocks.withColumn(
        "at", expr(f"explode(IF(phrase IS NULL, array(0), {phrase_offsets_sql}))")
    ).selectExpr(
        "doc_id",
        "text_hash",
        "template_no",
        "label",
        f"CAST(stretch_no AS bigint) * {chunk_stride} + start + at AS start_word",
        "start_word + size(coalesce(phrase, block)) AS end_word",
        "common / size(tokens) AS containment",
    )
    return matches.distinct()


def label_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    base_templates: Sequence[Template] = COMMON_NAMES,
    percent: int = 80,
) -> DataFrame:
    """Aggregate the `find_licenses` matches for each input row, including duplicates and rows with a null id.

    `labels` is the sorted list of labels, and `score` is the highest containment, or 0. Matches of
    `base_templates` are also aggregated separately into `n_base`, `base_labels`, and the minimum and maximum
    start offsets `first_word` and `last_word` (null if there are none). `n_words` is 0 for a null text.
    A passage that matches boilerplate clauses from several licences gets the label of the best match.
    """
    is_base = col("template_no").isin(
        [i for i, template in enumerate(templates) if template in base_templates]
    )
    is_stock = col("template_no").isin(
        [i for i, template in enumerate(templates) if template.stock]
    )
    match_struct = struct("label", "start_word", "end_word", "containment")
    match_summary = (
        find_licenses(docs, templates, percent)
        .groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(
            count_if(is_base).alias("n_base"),
            F.min(when(is_base, col("start_word"))).alias("first_word"),
            F.max(when(is_base, col("start_word"))).alias("last_word"),
            collect_set(when(is_base, col("label"))).alias("base_labels"),
            collect_set(when(~is_stock, col("label"))).alias("labels"),
            collect_set(when(is_stock, match_struct)).alias("stock"),
            F.max("containment").alias("score"),
        )
        .withColumn("labels", _add_stock_clause_labels(col("labels"), col("stock")))
    )
    word_counts = docs.select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("key"),
        regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("n_words"),
    )
    return word_counts.join(match_summary, "key", "left").selectExpr(
        "key.doc_id",
        "coalesce(n_words, 0) AS n_words",
        "coalesce(n_base, 0) AS n_base",
        "first_word",
        "last_word",
        "sort_array(coalesce(base_labels, array())) AS base_labels",
        "sort_array(coalesce(labels, array())) AS labels",
        "coalesce(score, 0) AS score",
    )


def _add_stock_clause_labels(labels: Column, matches: Column) -> Column:
    """Add the labels of matched boilerplate clauses to `labels`.

    A match is skipped if an overlapping one scores higher or a licence already in `labels` reuses the clause.
    """
    reused_by = create_map(
        *[lit(label) for pair in ADOPTED_CLAUSES.items() for label in pair]
    )

    def should_keep(match: Column) -> Column:
        def is_better_match(other: Column) -> Column:
            overlaps = (other.start_word < match.end_word) & (
                match.start_word < other.end_word
            )
            return overlaps & (other.containment > match.containment)

        return ~exists(matches, is_better_match) & ~array_contains(
            labels, reused_by[match.label]
        ).eqNullSafe(True)

    return array_union(labels, F.filter(matches, should_keep).label)


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(WORD_PATTERN), 0)


def _tokenize_template(template: Template) -> list[str]:
    return re.findall(WORD_PATTERN, template.text.lower())


def _sort_by_frequency(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency. Other tokens cannot match and are ignored."""
    tokens = docs.select(explode(_tokenize("text")).alias("token"))
    counts = dict(
        tokens.filter(col("token").isin(sorted(vocabulary)))
        .groupBy("token")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_rows(
    template_no: int, template: Template, token_order: Sequence[str], percent: int
) -> list[dict]:
    """Build a template's inverted index rows, one per prefix token."""
    words = _tokenize_template(template)
    tokens = [word for word in token_order if word in words]
    min_overlap = len(tokens) if template.verbatim else -(-percent * len(tokens) // 100)
    common_fields = {
        "template_no": template_no,
        "label": template.label,
        "stride": 1 << (len(words) - 1).bit_length(),
        "needed": min_overlap,
        "tokens": tokens,
        "phrase": words if template.verbatim else None,
    }
    return [
        {"token": token, **common_fields}
        for token in tokens[: len(tokens) - min_overlap + 1]
    ]


def _build_index_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.sql(
        f"SELECT inline(from_json(:rows, 'array<struct<{_INDEX_DDL}>>'))",
        {"rows": json.dumps(rows)},
    )


def _split_into_chunks(docs: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into chunks starting every `stride` words, overlapping so each block fits the chunk it starts in."""
    tokenized = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), _tokenize("text").alias("words")
    )
    starts_sql = f"sequence(1, greatest(size(words), 1), {stride})"
    chunks_sql = (
        f"transform({starts_sql}, start -> slice(words, start, {stride + overlap}))"
    )
    return tokenized.selectExpr(
        "doc_id", "text_hash", f"posexplode({chunks_sql}) AS (stretch_no, stretch)"
    )
