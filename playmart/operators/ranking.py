"""Select the latest or top N rows per key, with map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls rank lowest."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows for each key, with a new 1-based `rank` column."""
    # Filtering right after the window lets Spark apply the limit both before and after the shuffle.
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {limit}")
