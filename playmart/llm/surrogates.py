"""Replace PII with keyed, format-preserving surrogates, using only DataFrame functions.

Email, IPv4, IPv6 and MAC addresses and phone, card, bank account and social security numbers keep their
format and valid check digits, even in text without spaces. Known given names map to others of the same
gender and script; other names keep their script, length and gendered suffix.

Each entity has one surrogate across the corpus, however it is formatted, which preserves referential
integrity. A candidate is regenerated if it collides with a real value in the corpus or with another
entity's surrogate, so distinct entities stay distinct. Texts without PII are not shuffled.
"""

from __future__ import annotations

import hmac
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    from_json,
    lit,
    map_keys,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    size,
    split,
    struct,
    when,
    zip_with,
)

from playmart import scratch
from playmart.llm.entities import (
    dispatch_by_kind,
    classify_mention,
    may_have_entities,
    build_mention_pattern,
)
from playmart.llm.person_names import GIVEN_NAMES
from playmart.operators.joins import lookup, union_all

_MAX_ATTEMPTS = 64
# After this many collisions, assume the format has few unused values and allow longer surrogates.
_ATTEMPTS_PER_FORMAT = 4
_REPLACEMENTS_DDL = "array<struct<kind: string, surrogate: string>>"


def pseudonymize_texts(docs: DataFrame, key: str) -> DataFrame:
    """Return each row's `doc_id`, pseudonymized `text` and `replacements` (`kind` and `surrogate`).

    Surrogates are deterministic for a given `key`. Anyone with the key can verify guesses of the original
    values, and it appears in query plans, so keep both private. Null text stays null, texts are never
    truncated, and duplicate rows and rows with a null id are processed normally.
    """
    return _rewrite_documents(docs.select("doc_id", "text"), key).select(
        "doc.*", "replacements"
    )


def replace_personal_data(
    docs: DataFrame, key: str, length_column: str = "n_chars"
) -> DataFrame:
    """Pseudonymize `text` as in `pseudonymize_texts`, preserving all rows and columns.

    If `length_column` exists, it is recomputed for rows whose text changed.
    """
    doc = col("doc")
    if length_column in docs.columns:
        length = F.length("doc.text").cast(docs.schema[length_column].dataType)
        doc = when(
            size("replacements") > 0, doc.withField(length_column, length)
        ).otherwise(doc)
    return _rewrite_documents(docs, key).select(doc.alias("doc")).select("doc.*")


def assign_surrogates(entities: DataFrame, key: str, scratch_dir: str) -> DataFrame:
    """Add a `surrogate`, unique within each kind, to distinct (`kind`, `value`) rows."""
    kind, value = col("kind"), col("value")
    name_map = _build_given_name_map(key)
    entities = scratch.materialize(
        entities.withColumn("surrogate", when(kind == "name", name_map[value])),
        scratch_dir,
    )
    given_names = entities.sparkSession.range(1).select(
        lit("name").alias("kind"), explode(map_keys(name_map))
    )
    real_values = entities.select("kind", value.alias("surrogate")).union(given_names)
    assigned = [entities.filter("surrogate IS NOT NULL")]
    pending = entities.filter("surrogate IS NULL")
    for attempt in range(_MAX_ATTEMPTS):
        if pending.isEmpty():
            return union_all(assigned)
        seeded = pending.withColumn(
            "seed", sha2(concat_ws("\0", lit(f"{key}\0{attempt}"), kind, value), 256)
        )
        candidate = dispatch_by_kind(
            kind,
            lambda handler: handler.invent(
                value, col("seed"), attempt // _ATTEMPTS_PER_FORMAT
            ),
        )
        reserved = real_values.union(union_all(assigned).select("kind", "surrogate"))
        combined = seeded.select(
            "kind", "value", candidate.alias("surrogate")
        ).unionByName(reserved, allowMissingColumns=True)
        rank = row_number().over(
            Window.partitionBy("kind", "surrogate").orderBy(asc_nulls_first("value"))
        )
        ranked = scratch.materialize(
            combined.withColumn("won", rank == 1).filter(value.isNotNull()), scratch_dir
        )
        assigned.append(ranked.filter("won").drop("won"))
        pending = ranked.filter("NOT won").drop("won")
    raise RuntimeError(
        f"the corpus uses up nearly all values of the kind {pending.first().kind}"
    )


def _build_given_name_map(key: str) -> Column:
    """Map each given name to the next of the same gender and script in HMAC order, wrapping around."""
    name_map = {}
    for names in GIVEN_NAMES.values():
        ordered = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        name_map.update(zip(ordered, ordered[1:] + ordered[:1]))
    return from_json(lit(json.dumps(name_map)), "map<string, string>")


def _rewrite_documents(docs: DataFrame, key: str) -> DataFrame:
    """Return each row as a `doc` struct with pseudonymized text, plus its `replacements`."""
    rows = docs.select(struct("*").alias("doc"))
    text = col("doc.text")
    numbered = rows.filter(may_have_entities(text)).withColumn(
        "row_no", monotonically_increasing_id()
    )
    candidate_docs = scratch.materialize(numbered)
    fragments = split(text, build_mention_pattern(text), -1)
    parts = zip_with(
        fragments,
        "replacements.surrogate",
        lambda prefix, surrogate: concat_ws("", prefix, surrogate),
    )
    no_replacements = array().cast(_REPLACEMENTS_DDL)
    rewritten = (
        candidate_docs.join(_build_replacements(candidate_docs, key), "row_no", "left")
        .withColumn("replacements", coalesce("replacements", no_replacements))
        .select(
            col("doc").withField("text", array_join(parts, "")).alias("doc"),
            "replacements",
        )
        .withColumn(
            "replacements",
            F.filter("replacements", lambda replacement: replacement.kind.isNotNull()),
        )
    )
    return rewritten.union(
        rows.filter(~may_have_entities(text)).withColumn(
            "replacements", no_replacements
        )
    )


def _build_replacements(candidate_docs: DataFrame, key: str) -> DataFrame:
    """Return the replacements for each `row_no` in mention order. Unclassified mentions are unchanged."""
    text = col("doc.text")
    mention = col("mention")
    kind = col("kind")
    mentions = (
        candidate_docs.select(
            "row_no",
            posexplode(regexp_extract_all(text, build_mention_pattern(text), 0)),
        )
        .toDF("row_no", "place", "mention")
        .withColumn("kind", classify_mention(mention))
        .withColumn(
            "value", dispatch_by_kind(kind, lambda handler: handler.identify(mention))
        )
    )
    with scratch.temporary_folder(candidate_docs.sparkSession) as scratch_dir:
        mentions = scratch.materialize(mentions, scratch_dir)
        surrogates = assign_surrogates(
            mentions.select("kind", "value").dropna().distinct(), key, scratch_dir
        )
        joined = lookup(
            mentions,
            surrogates,
            ["kind", "value"],
            "left",
            spread_by=["row_no", "place"],
        )
        formatted = coalesce(
            dispatch_by_kind(
                kind, lambda handler: handler.write(mention, col("surrogate"))
            ),
            mention,
        )
        replacements = joined.select(
            "row_no", "place", struct(kind, formatted.alias("surrogate")).alias("new")
        )
        sorted_replacements = expr(
            "sort_array(collect_list((place, new))).new AS replacements"
        )
        return scratch.materialize(
            replacements.groupBy("row_no").agg(sorted_replacements)
        )
