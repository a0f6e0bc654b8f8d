"""Filter out, without a shuffle, rows that cannot match a table too large to broadcast.

The table's keys are loaded into a size-capped Bloom filter. Beyond its capacity the false positive rate
rises and fewer rows are filtered out, but there are never false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from playmart import scratch
from playmart.operators.joins import null_safe_anti_join
from playmart.operators.sizing import get_conf_bytes

# The false positive rate is about 1 in 60 for up to 12 million keys.
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4
_MAX_WORDS = 2**21
_VALUE_BYTES = 16


def split_by_candidate_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], folder: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches using a Bloom filter of `keys`.

    The `on` columns are compared with null-safe equality. `keys` is read twice. Both results remain
    valid as long as the scratch `folder` exists.
    """
    dtypes = dict(rows.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'CAST({name} AS {dtypes[name]})' for name in on)})"
    )
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = expr(f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {num_words})")
    mask = expr(
        " | ".join(
            f"(1L << int(({key_hash} >> {6 * i}) & 63))" for i in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = scratch.materialize(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits")), folder
    )
    might_match = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask)
    return rows.join(broadcast(bloom_filter), might_match, "left_semi"), rows.join(
        broadcast(bloom_filter), might_match, "left_anti"
    )


def subtract(
    rows: DataFrame, exclusions: DataFrame, on: Sequence[str], folder: str
) -> DataFrame:
    """Return the rows with no null-safe match in `exclusions`, minimizing the shuffle of the larger side.

    Both inputs are read several times, so they should be materialized. The result remains valid as long
    as `folder` exists.
    """
    exclusions = exclusions.select(*on)
    # Estimate size from the row count, because sorted files can be 30x smaller than their rows in memory.
    exclusion_count = exclusions.count()
    broadcast_threshold = get_conf_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    if exclusion_count * len(on) * _VALUE_BYTES <= broadcast_threshold:
        return null_safe_anti_join(rows, broadcast(exclusions), on)
    if rows.count() > exclusion_count:
        candidates, unmatched = split_by_candidate_keys(rows, exclusions, on, folder)
        return unmatched.unionByName(
            null_safe_anti_join(candidates, exclusions.hint("merge"), on)
        )
    candidates, _ = split_by_candidate_keys(exclusions, rows, on, folder)
    # Materialize first: with the scan below two joins, Spark would read each table bucket in one task, however large.
    return null_safe_anti_join(rows, scratch.materialize(candidates, folder), on)
