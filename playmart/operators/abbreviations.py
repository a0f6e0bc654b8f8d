"""Lossless dictionary encoding of long, frequent strings to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
    substr,
)

from playmart.operators.sizing import fits_one_task

# These limits cap the dictionary at 4 MB. Other strings are shuffled in full, with a prefix no code starts with.
_CODES = 4096
_LONGEST_BYTES = 1024
_IN_FULL = " "


def with_dictionary_encoding(
    rows: DataFrame,
    columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    reference_df: DataFrame | None = None,
) -> DataFrame:
    """Dictionary-encode the most frequent strings in `columns`, apply a `transform` that shuffles, then decode.

    The transform must preserve these columns and may only compare them for equality. Building the dictionary
    requires a scan of the columns; pass `reference_df` to scan a cheaper DataFrame with similar values.
    """
    reference_df = rows if reference_df is None else reference_df
    if fits_one_task(reference_df):
        return transform(rows)
    value_counts = (
        reference_df.select(explode(array(*columns)).alias("text"))
        .groupBy("text")
        .count()
    )
    candidates = value_counts.filter(f"octet_length(text) <= {_LONGEST_BYTES}").orderBy(
        desc("count"), "text"
    )
    top_values = [row.text for row in candidates.take(_CODES)]
    arrays = [
        pa.array(values, pa.string())
        for values in (top_values, map(str, range(len(top_values))))
    ]
    dictionary = broadcast(
        rows.sparkSession.createDataFrame(pa.table(arrays, ["_text", "_code"]))
    )
    for name in columns:
        encoded = coalesce("_code", concat(lit(_IN_FULL), name))
        rows = (
            rows.join(dictionary, col(name) == col("_text"), "left")
            .withColumn(name, encoded)
            .drop(*dictionary.columns)
        )
    rows = transform(rows)
    for name in columns:
        decoded = coalesce("_text", substr(name, lit(len(_IN_FULL) + 1)))
        rows = (
            rows.join(dictionary, col(name) == col("_code"), "left")
            .withColumn(name, decoded)
            .drop(*dictionary.columns)
        )
    return rows
