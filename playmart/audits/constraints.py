"""Checks for declared constraints that Parquet does not enforce. Each check scans the table once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from playmart.schema import Table


def find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return the duplicate primary key values and their row counts."""
    key = table.primary_key
    return (
        df.groupBy(key)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"'{key}' AS key_column",
            f"string({key}) AS key_value",
            "row_count",
        )
    )


def count_attribute_conflicts(df: DataFrame, table: Table) -> DataFrame:
    """Count the keys with conflicting values for each dimension attribute, treating null as a value."""
    key, *attributes = table.columns
    conflict_template = "min({0}) <> max({0}) OR count({0}) NOT IN (0, count(*)) AS {0}"
    conflicts_per_key = df.groupBy(key).agg(
        *[F.expr(conflict_template.format(name)) for name in attributes]
    )
    metric_exprs = [
        f"'{name}' AS column_name, count(*) AS checked_keys, count_if({name}) AS conflicting_keys"
        for name in attributes
    ]
    return _aggregate_column_metrics(conflicts_per_key, table, metric_exprs)


def count_not_null_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count the nulls in each required column."""
    metric_exprs = [
        f"""'{field.name}' AS column_name,
            count(*) AS checked_rows,
            count_if({field.name} IS NULL) AS null_rows"""
        for field in table.fields
        if field.required
    ]
    return _aggregate_column_metrics(df, table, metric_exprs).withColumn(
        "passed", F.expr("null_rows = 0")
    )


def check_text_widths(df: DataFrame, table: Table) -> DataFrame:
    """Report each text column's maximum length in UTF-8 bytes and how many values exceed its width."""
    metric_exprs = [
        f"""'{field.name}' AS column_name,
            {field.width} AS declared_bytes,
            max(octet_length({field.name})) AS max_bytes,
            count_if(octet_length({field.name}) > {field.width}) AS too_wide_rows"""
        for field in table.fields
        if field.width
    ]
    return _aggregate_column_metrics(df, table, metric_exprs)


def _aggregate_column_metrics(
    df: DataFrame, table: Table, metric_exprs: list[str]
) -> DataFrame:
    structs = ", ".join(f"struct({expr})" for expr in metric_exprs)
    totals = df.selectExpr(f"array({structs}) AS findings")
    return totals.selectExpr(f"'{table.name}' AS table_name", "inline(findings)")
