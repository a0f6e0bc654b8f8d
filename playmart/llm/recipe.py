"""Default corpus preparation settings, shared by the queries and the pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from playmart import filesystem
from playmart.llm import mixing, packing
from playmart.llm.tokenizing import Encoder
from playmart.llm.toxicity import Lexicon
from playmart.llm.toxicity_training import learn_lexicon
from playmart.operators.sizing import repartition_if_small

# Spark redacts configs with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.playmart.surrogate.secret"

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
MAX_GAP = 16

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Use 4 MB Arrow batches instead of 64 MB unless configured, since both the JVM and Python buffer them."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "4MB")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(filesystem.escape_glob(f"{data_dir}/{name}.parquet"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, tuning batch size and partitioning for expensive per-row processing."""
    use_small_batches(spark)
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def held_out() -> Column:
    """Return whether `doc_id` is in the holdout set (a third of ids, by hash); false for null."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Train a lexicon on the labels in `data_dir`, excluding the holdout set."""
    return learn_lexicon(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~held_out())
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. The default is public, so use it only for testing."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "trial")


def compute_mixing_rates(docs: DataFrame) -> DataFrame:
    """Compute source sampling rates with cycling weights 3, 1, 2, a 150% word budget and at most two repeats."""
    weighted_sources = mixing.with_cycling_weights(
        mixing.compute_source_sizes(docs), (3, 1, 2)
    )
    return mixing.compute_sampling_rates(weighted_sources, budget=1.5, max_repeats=2)


def packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return pieces packed into 4096-token sequences, with checksums. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    encoder = Encoder(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY),
        special_as_text=False,
    )
    return packing.pack_examples(docs, encoder, END_ID, max_gap=MAX_GAP).withColumn(
        "ids_crc32", crc32("token_ids")
    )
