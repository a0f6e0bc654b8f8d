"""Validated ingestion: valid rows go to the target table and rejected rows to a quarantine table.

Input rows carry their validation result in `reason` and `column_name`, both null for valid rows.
Rows are computed once, and a single write populates both tables. Only rows that need surrogate IDs
are first materialized in scratch storage, because assigning gapless IDs requires a count.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame

from playmart import filesystem, scratch
from playmart.operators.numbering import assign_sequential_ids
from playmart.schema import LOAD_ERRORS, REJECTED_ROWS, Table
from playmart.session import file_isolated_session, in_background
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.drafts import KEEP_PARTITIONING, StagedWrite
from playmart.warehouse.pruning import in_load

IS_REJECTED = "reason IS NOT NULL"


def _build_constraint_checks(table: Table) -> list[tuple[str, str, str]]:
    """Return (violation condition, reason, column) for each enforced constraint, in column order.

    Required columns must be non-null and within their width. Other text passed the same width check in staging.
    """
    checks = []
    for field in table.fields:
        if field.required:
            checks.append((f"{field.name} IS NULL", "missing_value", field.name))
        if field.required and field.width:
            checks.append(
                (f"octet_length({field.name}) > {field.width}", "too_wide", field.name)
            )
    return checks


def with_rejection_reason(df: DataFrame, table: Table) -> DataFrame:
    """Add the `reason` and `column_name` of each row's first constraint violation."""
    checks = _build_constraint_checks(table)
    reason_cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for condition, reason, _ in checks
    )
    column_cases = " ".join(
        f"WHEN {condition} THEN '{column}'" for condition, _, column in checks
    )
    return df.selectExpr(
        "*",
        f"CASE {reason_cases} END AS reason",
        f"CASE {column_cases} END AS column_name",
    )


def filter_valid_rows(df: DataFrame, table: Table) -> DataFrame:
    """Keep rows that satisfy all constraints, using a filter that supports predicate pushdown."""
    return df.filter(
        " AND ".join(
            f"NOT ({condition})" for condition, _, _ in _build_constraint_checks(table)
        )
    )


def append_validated_rows(
    warehouse: Warehouse,
    checked: Mapping[Table, DataFrame],
    load_id: str,
    on_commit: Callable[[Table], None] | None = None,
    dealt: Collection[Table] = (),
) -> dict[Table, DataFrame]:
    """Append validated rows to their tables and return each table's stored rows for this load.

    Tables are written concurrently but committed sequentially in the given order, stopping at the
    first failure. Tables that already contain the load are not recomputed. Inputs for tables in
    `dealt` are already range-partitioned by their sort key and are not shuffled again.
    """
    write_jobs = [
        partial(write_drafts, warehouse, t, df, load_id, t in dealt)
        for t, df in checked.items()
    ]
    with in_background(warehouse.spark, write_jobs) as futures:
        for table, future in zip(checked, futures):
            warehouse.commit(*future.result())
            if on_commit:
                on_commit(table)
    return {table: warehouse.read(table, in_load(load_id)) for table in checked}


def write_drafts(
    warehouse: Warehouse,
    table: Table,
    checked: DataFrame,
    load_id: str,
    dealt: bool = False,
) -> list[StagedWrite]:
    """Stage a load and return the writes to commit, or an empty list if the load already exists.

    The quarantine write comes first, so a load is never committed without its rejected rows.
    """
    if warehouse.has_load(table, load_id):
        return []
    with scratch.temporary_folder(warehouse.spark) as scratch_dir:
        if table.identity:
            checked = _with_surrogate_ids(
                warehouse, table, checked, f"{scratch_dir}/unnumbered", dealt
            )
        quarantine_table, checked = _prepare_quarantine_rows(table, checked)
        valid_write = warehouse.draft(table, load_id)
        quarantine_write = warehouse.draft(quarantine_table, f"{load_id}.{table.name}")
        valid_write.write_split(
            checked, quarantine_write, IS_REJECTED, KEEP_PARTITIONING if dealt else None
        )
    return [quarantine_write, valid_write]


def _with_surrogate_ids(
    warehouse: Warehouse,
    table: Table,
    checked: DataFrame,
    scratch_dir: str,
    dealt: bool,
) -> DataFrame:
    """Assign the table's next surrogate IDs to valid rows. Rejected rows are numbered last to avoid gaps."""
    flagged_df = checked.selectExpr("*", f"int({IS_REJECTED}) AS rejected")
    spark = warehouse.spark
    if dealt:
        spark = file_isolated_session(spark)
        flagged_df = flagged_df.sortWithinPartitions("rejected", table.sort_key)
    flagged_df.write.options(**scratch.COMPACT_PARQUET_OPTIONS).partitionBy(
        "rejected"
    ).parquet(scratch_dir)
    materialized_df = spark.read.schema(flagged_df.schema).parquet(
        filesystem.escape_glob(scratch_dir)
    )
    return assign_sequential_ids(
        materialized_df, table.identity, warehouse.next_id(table)
    )


def _prepare_quarantine_rows(
    table: Table, checked: DataFrame
) -> tuple[Table, DataFrame]:
    """Select the quarantine table and add its columns. Raw records are kept verbatim, derived rows as JSON."""
    if "raw_text" in checked.columns:
        return LOAD_ERRORS, checked
    row_json = f"to_json(struct({', '.join(table.value_columns)})) AS row_json"
    return REJECTED_ROWS, checked.selectExpr(
        "*", f"'{table.name}' AS table_name", row_json
    )
