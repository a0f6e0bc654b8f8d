"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. Its result is
checkpointed as Parquet under `spark.checkpoint.dir`, so losing an executor only recomputes part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart import scratch
from playmart.llm import mixing, near_duplicates, recipe, surrogates, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the labels in the data directory."""
    recipe.use_small_batches(spark)
    return toxicity.drop_toxic(docs, recipe.train_toxicity_lexicon(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    recipe.use_small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize names, addresses and numbers with keyed surrogate values."""
    return surrogates.replace_personal_data(docs, recipe.get_surrogate_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original document ID."""
    return mixing.mix(docs, recipe.compute_mixing_rates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its tokens into sequences; `packing.assemble_sequences` joins the segments."""
    recipe.use_small_batches(spark)
    return recipe.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory and return the packed segments.

    Intermediate results are deleted, so no temporary copy containing PII remains after the run.
    """
    return _run_stages(spark, recipe.documents(spark, sf_dir), sf_dir)


@scratch.tidy
def _run_stages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
