"""Hash-based deduplication that avoids shuffling columns not needed downstream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

FINGERPRINT_COLUMNS = ("fingerprint_a", "fingerprint_b")


def fingerprint_exprs(columns: Sequence[str]) -> list[str]:
    """Return aliased SQL expressions for the two halves of a 128-bit hash of `columns`."""
    # xxhash64 skips nulls, so each value is preceded by a null indicator.
    hash_args = "".join(f", {name} IS NULL, {name}" for name in columns)
    return [
        f"xxhash64({seed}{hash_args}) AS {name}"
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]


def with_fingerprint(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Select `keep_cols` and replace all other columns with a 128-bit hash stored in two columns."""
    return df.selectExpr(
        *keep_cols,
        *fingerprint_exprs([name for name in df.columns if name not in keep_cols]),
    )


def deduplicate(
    df: DataFrame, keep_cols: Sequence[str], id_col: str | None = None
) -> DataFrame:
    """Drop duplicate rows and project the result to `keep_cols`.

    All columns are compared, not only `keep_cols`. If given, `id_col` is excluded from the comparison
    and its minimum is returned for each group of duplicates.
    """
    if id_col is None:
        return with_fingerprint(df, keep_cols).distinct().drop(*FINGERPRINT_COLUMNS)
    groups = with_fingerprint(df, [*keep_cols, id_col]).groupBy(
        *keep_cols, *FINGERPRINT_COLUMNS
    )
    return groups.agg(F.min(id_col).alias(id_col)).drop(*FINGERPRINT_COLUMNS)


def set_fingerprint(columns: Sequence[str]) -> Column:
    """Return an aggregate that computes an order-independent 128-bit hash string for a set of distinct rows."""
    halves = [
        f"hex(bit_xor(xxhash64({seed}, {', '.join(columns)})))" for seed in range(2)
    ]
    return expr(f"concat_ws('-', {', '.join(halves)})")
