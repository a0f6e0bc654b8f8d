"""Summary reports on warehouse tables, computed from the stored data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from playmart import scratch
from playmart.operators.joins import union_all
from playmart.operators.repeats import (
    FINGERPRINT_COLUMNS,
    fingerprint_exprs,
    with_fingerprint,
)
from playmart.schema import (
    LOAD_ERRORS,
    REJECTED_ROWS,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
)
from playmart.sources.records import LOG_SOURCE
from playmart.warehouse import Warehouse, layout

_LAYOUT_METRICS = (
    *("rows_before", "rows_after", "files_before", "files_after"),
    *("changed_rows", "split_keys", "rows_out_of_order", "overlapping_files"),
)


def _metric_exprs(table: Table) -> dict[str, str]:
    surrogate_key = table.identity or "bigint(NULL)"
    return {
        "row_count": "count(*)",
        "distinct_keys": f"count(DISTINCT {table.columns[0]})",
        "distinct_rows": f"count(DISTINCT struct({', '.join(fingerprint_exprs(table.value_columns))}))",
        "distinct_ids": (
            f"count(DISTINCT {surrogate_key})" if table.identity else surrogate_key
        ),
        "max_id": f"max({surrogate_key})",
    }


def table_counts(
    warehouse: Warehouse, tables: Sequence[Table], *metrics: str
) -> DataFrame:
    """Return one row per table, numbered by `step_no`, with the requested metrics.

    Available metrics are `row_count`, `distinct_keys` (of the first column), `distinct_rows` (by 128-bit
    fingerprint, ignoring the surrogate key), `distinct_ids` and `max_id` (both of the surrogate key, or
    null if the table has none).
    """
    return union_all(
        warehouse.read(table).selectExpr(
            f"{step_no} AS step_no",
            f"'{table.name}' AS table_name",
            *[f"{_metric_exprs(table)[name]} AS {name}" for name in metrics],
        )
        for step_no, table in enumerate(tables, 1)
    )


def with_rejected_counts(counts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add `rejected_rows`, the number of quarantined rows for each target table."""
    warehouse.create(LOAD_ERRORS, REJECTED_ROWS)
    target_table_expr = (
        f"IF(source = '{LOG_SOURCE}', '{STAGING_EVENTS.name}', '{STAGING_SONGS.name}')"
    )
    rejected_rows = warehouse.read(REJECTED_ROWS).select("table_name")
    open_errors = warehouse.read(LOAD_ERRORS, "closed IS NOT TRUE").selectExpr(
        target_table_expr
    )
    rejected_counts = (
        rejected_rows.union(open_errors)
        .groupBy("table_name")
        .agg(count("*").alias("rejected_rows"))
    )
    joined = counts.join(rejected_counts, "table_name", "left").fillna(
        0, ["rejected_rows"]
    )
    return joined.select(*counts.columns, "rejected_rows")


def list_columns(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return one row per column, with its catalog data type and its table's `row_count`."""

    def describe_table(table: Table) -> DataFrame:
        df = warehouse.read(table)
        column_structs = ", ".join(
            f"({column_no} AS column_no, '{name}' AS column_name, '{data_type}' AS data_type)"
            for column_no, (name, data_type) in enumerate(df.dtypes, 1)
        )
        return df.selectExpr("count(*) AS row_count").selectExpr(
            f"'{table.name}' AS table_name",
            f"inline(array({column_structs}))",
            "row_count",
        )

    return union_all(describe_table(table) for table in tables)


def _net_counts_by_fingerprint(signed_fingerprints: DataFrame) -> DataFrame:
    """Sum `sign` per table and fingerprint, skipping tables whose checksums cancel out to avoid a shuffle."""
    mismatch_expr = " OR ".join(
        f"sum(CAST({name} AS DECIMAL(20)) * sign) <> 0"
        for name in ("1", *FINGERPRINT_COLUMNS)
    )
    mismatch_flags = (
        signed_fingerprints.groupBy("table_name").agg(expr(mismatch_expr)).collect()
    )
    changed_table_rows = signed_fingerprints.filter(
        col("table_name").isin(
            [name for name, has_mismatch in mismatch_flags if has_mismatch]
        )
    )
    return changed_table_rows.groupBy("table_name", *FINGERPRINT_COLUMNS).agg(
        F.sum("sign").alias("sign")
    )


def audit_layout_change(
    warehouse: Warehouse, tables: Sequence[Table], apply_change: Callable[[], None]
) -> DataFrame:
    """Run `apply_change`, which should only alter file layout, and report its effect on each table.

    Returns row and file counts before and after, plus four counts that should be 0: `changed_rows`,
    `split_keys`, `rows_out_of_order` and `overlapping_files`. Rows are compared by 128-bit fingerprint.
    """

    def get_file_stats() -> DataFrame:
        return union_all(
            layout.check_file_overlap(warehouse, table) for table in tables
        )

    def get_signed_fingerprints(sign: int) -> DataFrame:
        fingerprints = (
            with_fingerprint(warehouse.read(t), []).withColumn(
                "table_name", lit(t.name)
            )
            for t in tables
        )
        return union_all(fingerprints).withColumn("sign", lit(sign))

    with scratch.temporary_folder(warehouse.spark) as folder:
        stats_before = get_file_stats().selectExpr(
            "table_name", "rows AS rows_before", "files AS files_before"
        )
        stats_before = scratch.materialize(stats_before, folder)
        fingerprints_before = scratch.materialize(get_signed_fingerprints(-1), folder)
        apply_change()
        net_counts = _net_counts_by_fingerprint(
            fingerprints_before.union(get_signed_fingerprints(1))
        )
        split_keys = layout.split_keys(
            warehouse, [table for table in tables if table.distribution_key]
        )
        metric_dfs = (
            stats_before,
            get_file_stats().withColumnsRenamed(
                {"rows": "rows_after", "files": "files_after"}
            ),
            net_counts.select("table_name", F.abs("sign").alias("changed_rows")),
            split_keys.withColumn("split_keys", lit(1)),
            *(
                layout.check_sort_order(warehouse, table)
                for table in tables
                if table.sort_key
            ),
        )
        all_metrics = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
        )
        totals = all_metrics.groupBy("table_name").agg(
            *[F.sum(name).alias(name) for name in _LAYOUT_METRICS]
        )
        return scratch.materialize(totals.fillna(0))
