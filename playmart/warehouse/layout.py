"""Utilities to use, maintain and validate physical table layout: slices (hash buckets) and sort order."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
)

from playmart.operators.joins import union_all
from playmart.operators.sizing import estimate_size_bytes, fits_broadcast, fits_one_task
from playmart.schema import Table
from playmart.session import file_isolated_session
from playmart.warehouse.catalog import Warehouse
from playmart.warehouse.drafts import KEEP_PARTITIONING, get_range_partition_keys

TARGET_FILE_BYTES = 256 * 1024 * 1024

# A slice above this multiple of the mean size would make the single task reading it a straggler.
_SLICE_SKEW_FACTOR = 2.5

# Spark appends the bucket ID to bucketed file names. An unbucketed table counts as a single slice.
_FILE_SLICE_SQL = r"int('0' || regexp_extract(_metadata.file_name, r'_(\d+)\.', 1))"


def estimate_slice_count(events_df: DataFrame) -> int:
    """Estimate the slice count for a warehouse holding only these events, at about one target-size file each."""
    return 1 + estimate_size_bytes(events_df) // TARGET_FILE_BYTES


def apply_per_slice(
    warehouse: Warehouse, tables: Sequence[Table], transform: Callable[..., DataFrame]
) -> DataFrame:
    """Apply `transform`, which joins or groups by the distribution key, to identically bucketed tables.

    Each non-skewed slice is processed by one task without a shuffle. Slices skewed by a hot key are
    processed in a separate branch that splits their files evenly across tasks.
    """
    file_stats_df = union_all(
        get_file_stats(warehouse, table).select("slice", "row_count")
        for table in tables
    )
    rows_per_slice = dict(file_stats_df.groupBy("slice").sum("row_count").collect())
    skew_threshold = (
        _SLICE_SKEW_FACTOR * sum(rows_per_slice.values()) / warehouse.slices
    )
    skewed_slices = [
        slice_id
        for slice_id, row_count in rows_per_slice.items()
        if row_count > skew_threshold
    ]
    is_skewed = expr(_FILE_SLICE_SQL).isin(skewed_slices)
    non_skewed_df = transform(*[warehouse.read(table, ~is_skewed) for table in tables])
    if not skewed_slices:
        return non_skewed_df
    return non_skewed_df.unionByName(
        transform(
            *[
                hide_bucketing(warehouse.read(table, is_skewed), table)
                for table in tables
            ]
        )
    )


def hide_bucketing(df: DataFrame, table: Table) -> DataFrame:
    """Hide a table's bucketing from the planner so a skewed slice is not assigned to a single task."""
    key = table.distribution_key
    return df.withColumn(key, expr(f"IF({key} IS NULL, NULL, {key})")) if key else df


def rewrite_table(
    warehouse: Warehouse,
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
    lookup_df: DataFrame,
) -> None:
    """Rewrite a table with a `transform` that deletes or updates rows but preserves sort and distribution keys.

    The transform joins against `lookup_df` and must broadcast it if it passes the size check. Files from a
    single write, whose ranges do not overlap, are then rewritten individually without a shuffle.
    """
    df = warehouse.read(table, notes=True)
    if (
        table.sort_key
        and not fits_one_task(df)
        and fits_broadcast(lookup_df)
        and len(warehouse.writes(table)) == 1
    ):
        per_file_df = (
            file_isolated_session(warehouse.spark)
            .table(warehouse.name_of(table))
            .select(df.columns)
        )
        warehouse.rewrite(table, transform(per_file_df), KEEP_PARTITIONING)
    else:
        warehouse.rewrite(table, transform(df))


def compact(
    warehouse: Warehouse, table: Table, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact a table's loads into sorted, non-overlapping files of about `file_bytes`.

    The file count never increases, and no file spans two cells (a cell is one slice of one partition).
    Each small cell goes to a single task and becomes one file. Large cells are range-partitioned, where
    each additional task adds only one file.
    """
    cell_col = concat_ws("/", "slice", *table.partition_columns).alias("cell")
    agg_exprs = count("*").alias("files"), F.sum("bytes").alias("bytes")
    cell_stats = (
        get_file_stats(warehouse, table).groupBy(cell_col).agg(*agg_exprs).collect()
    )
    if not cell_stats:
        return
    # A single task can receive up to two small cells' worth of data.
    large_cells = [row for row in cell_stats if row.bytes > file_bytes / 2]
    target_file_count = sum(math.ceil(row.bytes / file_bytes) for row in large_cells)
    num_partitions = max(
        min(target_file_count, sum(row.files - 1 for row in large_cells) + 1), 1
    )
    df = warehouse.read(table, notes=True)
    if (
        len(large_cells) == len(cell_stats)
        or len(cell_stats) == 1
        or not large_cells
        and fits_one_task(df)
    ):
        warehouse.rewrite(table, df, num_partitions)
        return
    with_cell_df = _read_with_file_metadata(warehouse, table).select(
        *df.columns, cell_col
    )
    is_large = col("cell").isin([row.cell for row in large_cells])
    partitioned_df = with_cell_df.filter(~is_large).repartitionByRange(
        len(cell_stats) - len(large_cells), "cell"
    )
    if large_cells:
        tiebreaker_cols = table.columns[:3]
        range_keys = (
            get_range_partition_keys(table, warehouse.slices, tiebreaker_cols)
            if table.sort_key
            else ["cell", F.hash(*tiebreaker_cols)]
        )
        partitioned_df = partitioned_df.union(
            with_cell_df.filter(is_large).repartitionByRange(
                num_partitions, *map(asc_nulls_last, range_keys)
            )
        )
    warehouse.rewrite(table, partitioned_df, KEEP_PARTITIONING)


def get_file_stats(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the `slice`, partition, `bytes`, `row_count` and sort key range of each non-empty file."""
    sort_col = col(table.sort_key) if table.sort_key else lit(None)
    return (
        _read_with_file_metadata(warehouse, table)
        .groupBy("file", "slice", "bytes", *table.partition_columns)
        .agg(
            count("*").alias("row_count"),
            F.min(sort_col).alias("least"),
            F.max(sort_col).alias("greatest"),
        )
    )


def check_file_overlap(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return one row counting `rows`, `files` and files that overlap within a slice, ignoring shared endpoints."""
    slice_window = Window.partitionBy("slice").orderBy("least", "greatest")
    preceding_max = F.max("greatest").over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (col("least") < preceding_max) | (
        lead("least").over(slice_window) < col("greatest")
    )
    file_stats_df = get_file_stats(warehouse, table).withColumn(
        "overlapping", overlaps if table.sort_key else lit(False)
    )
    return file_stats_df.selectExpr(
        f"'{table.name}' AS table_name",
        "ifnull(sum(row_count), 0) AS rows",
        "count(*) AS files",
        "count_if(overlapping) AS overlapping_files",
    )


def split_keys(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return `table_name` and `key` for distribution keys that span multiple slices, within or across tables."""
    key_slices_df = union_all(
        _read_with_file_metadata(warehouse, table).selectExpr(
            f"'{table.name}' AS name", f"{table.distribution_key} AS key", "slice"
        )
        for table in tables
    )
    keys_df = key_slices_df.groupBy("key").agg(
        collect_set("name").alias("names"), expr("min(slice) < max(slice) AS split")
    )
    return keys_df.filter("split").select(explode("names").alias("table_name"), "key")


def check_sort_order(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return a one-row summary of the stored files, including the sort key range and out-of-order row count."""
    keys_df = _read_with_file_metadata(warehouse, table).selectExpr(
        f"{table.sort_key} AS key", "file", "position"
    )
    previous_key = lag("key").over(Window.partitionBy("file").orderBy("position"))
    return keys_df.withColumn("before", previous_key).selectExpr(
        f"'{table.name}' AS table_name",
        f"'{table.sort_key}' AS sort_column",
        "count(*) AS row_count",
        "count_if(key IS NULL) AS null_keys",
        "string(min(key)) AS min_value",
        "string(max(key)) AS max_value",
        "count_if(key < before OR key IS NOT NULL AND before IS NULL AND position > 0)"
        " AS rows_out_of_order",
        "count_if(position = 0) AS file_count",
    )


def _read_with_file_metadata(warehouse: Warehouse, table: Table) -> DataFrame:
    return warehouse.spark.table(warehouse.name_of(table)).selectExpr(
        "*",
        "xxhash64(_metadata.file_path) AS file",
        f"{_FILE_SLICE_SQL} AS slice",
        "_metadata.file_size AS bytes",
        "_metadata.row_index AS position",
    )
