"""Queries that run each corpus operator on its full input table in a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from playmart.llm import mixing, recipe, toxicity
from playmart.llm.embedding_duplicates import find_embedding_duplicates
from playmart.llm.licenses import label_licenses
from playmart.llm.minhash import MinHash
from playmart.llm.near_duplicates import find_near_duplicates
from playmart.llm.secrets import find_secrets
from playmart.llm.surrogates import pseudonymize_texts

BASE_SECRET_KINDS = ("assign", "access", "hex")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 85%."""
    return find_near_duplicates(recipe.documents(spark, data_dir), MinHash(percent=85))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the base kinds."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_secrets(recipe.documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_SECRET_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or quotes."""
    labelled = label_licenses(recipe.documents(spark, data_dir))
    return labelled.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95."""
    return find_embedding_duplicates(
        recipe.read_table(spark, data_dir, "embeddings"), cosine=0.95
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the default mix, with its source's size and target."""
    docs = recipe.documents(spark, data_dir)
    sampled = mixing.sample_copy_counts(
        docs, recipe.compute_mixing_rates(docs)
    ).withColumn("size", mixing.word_count("doc.text"))
    return sampled.selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "doc.source",
        "copies",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each piece."""
    pieces = recipe.packed(recipe.documents(spark, data_dir))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document's text with format-preserving surrogates."""
    pseudonymized = pseudonymize_texts(
        recipe.documents(spark, data_dir), recipe.get_surrogate_key(spark)
    )
    return pseudonymized.withColumn("n_replaced", size("replacements").cast("bigint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a lexicon trained on the labels outside the holdout set."""
    docs = recipe.documents(spark, data_dir)
    score = toxicity.toxicity_score(
        "text", recipe.train_toxicity_lexicon(docs, data_dir)
    )
    scored = docs.select(
        "doc_id", recipe.held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )
