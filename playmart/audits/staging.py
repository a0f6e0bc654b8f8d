"""Checks on staging tables: column profiling and detection of missing or refired events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, shiftright

from playmart.operators.joins import union_all
from playmart.operators.ordered import with_previous
from playmart.schema import Table

# Groups of types that can be unpivoted into a single value column.
_COMPARABLE_TYPES = (("string",), ("int", "bigint"), ("double",))


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Count each column's nulls, empty strings, exact distinct values and rows with the most frequent value."""
    value_counts = []
    for types in _COMPARABLE_TYPES:
        columns = [field.name for field in table.value_fields if field.type in types]
        is_empty = "value = ''" if "string" in types else "false"
        if columns:
            unpivoted = df.unpivot([], columns, "column_name", "value")
            value_counts.append(
                unpivoted.groupBy("column_name", "value")
                .count()
                .selectExpr(
                    "column_name",
                    "value IS NULL AS is_null",
                    f"{is_empty} AS is_empty",
                    "count",
                )
            )
    # Add a zero count per column so that every column is reported even if the table is empty.
    zero_counts = df.sparkSession.sql(
        "SELECT explode(:names) AS column_name, true AS is_null, false AS is_empty, 0L AS count",
        {"names": lit(table.value_columns)},
    )
    return (
        union_all([*value_counts, zero_counts])
        .groupBy(lit(table.name).alias("table_name"), "column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(is_null, count, 0)) AS null_rows"),
            expr("sum(IF(is_empty, count, 0)) AS empty_rows"),
            expr("count_if(NOT is_null) AS distinct_values"),
            expr("max(IF(is_null, 0, count)) AS top_value_rows"),
        )
    )


def find_session_gaps(events: DataFrame) -> DataFrame:
    """Find sessions with gaps in their item numbers, or with the same number at multiple timestamps."""
    session_keys = ["user_id", "session_id"]
    items = (
        events.dropna(subset=[*session_keys, "iteminsession"])
        .groupBy(*session_keys, col("iteminsession").alias("item"))
        .agg(expr("min(ts) < max(ts) AS refired"))
    )
    lagged = with_previous(
        items,
        ["item"],
        keys=session_keys,
        order=["item"],
        slice_by=shiftright("item", 12),
    )
    return (
        lagged.withColumn("gap", expr("coalesce(bigint(item) - previous.item - 1, 0)"))
        .groupBy(*session_keys)
        .agg(
            F.min("item").alias("first_item"),
            F.max("item").alias("last_item"),
            F.sum("gap").alias("missing_items"),
            F.max("gap").alias("longest_gap"),
            count_if("refired").alias("refired_items"),
        )
        .filter("missing_items > 0 OR refired_items > 0")
    )
