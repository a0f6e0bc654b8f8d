"""Assign row IDs that are stable across task retries, without sorting or shuffling the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    monotonically_increasing_id,
    xxhash64,
)

from playmart import scratch
from playmart.operators.sizing import file_count

# Each file offset takes 16 bytes, so this caps the broadcast at 64 MB.
MAX_BROADCAST_FILES = 4_000_000


def write_with_ordered_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Materialize `df` in scratch storage with unique IDs that increase in row order but may have gaps."""
    return scratch.materialize(df.withColumn(id_col, monotonically_increasing_id()))


def assign_sequential_ids(
    parquet_df: DataFrame, id_col: str, start_id: int = 0
) -> DataFrame:
    """Assign consecutive IDs, starting at `start_id`, to all rows of one Parquet directory.

    A row's ID is its index in its file plus the row count of all preceding files, so IDs follow the
    write order. Files are immutable, so a retried task produces the same IDs. Only one count per file
    is shuffled.
    """
    with_metadata = parquet_df.selectExpr(
        "*", "_metadata.file_path AS _path", "_metadata.row_index AS _position"
    )
    file_key = xxhash64("_path").alias("_file")
    # Sort by path length first, because task numbers can exceed their five-digit zero padding.
    running_total = F.sum("count").over(Window.orderBy(length("_path"), "_path"))
    offsets = (
        with_metadata.groupBy("_path")
        .count()
        .select(file_key, (start_id + running_total - col("count")).alias("_start"))
    )
    if file_count(parquet_df) <= MAX_BROADCAST_FILES:
        offsets = broadcast(offsets)
    with_offsets = with_metadata.select("*", file_key).join(offsets, "_file")
    return with_offsets.selectExpr(
        f"_start + _position AS {id_col}", *parquet_df.columns
    )
