"""Staged writes: table files go to a new directory and are invisible to readers until committed."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr

from playmart import filesystem
from playmart.operators.sizing import fits_one_task
from playmart.schema import Table

# Partition column that separates the main and side outputs of a split write.
_PART = "part"
_MAIN, _SIDE = 0, 1
_COMPRESSION = "zstd"

# Sentinel partition count: the input is already range-partitioned by the sort key.
KEEP_PARTITIONING = -1


@dataclass(frozen=True)
class StagedWrite:
    """The output directory for a single write of a load. `slices` is the number of hash buckets."""

    table: Table
    load_id: str
    folder: str
    slices: int = 1

    @property
    def time(self) -> int:
        """Start time of the write, in epoch nanoseconds."""
        return int(self.folder.rpartition("/")[2])

    @property
    def data_folder(self) -> str:
        """Root directory of the Parquet files, with partition subdirectories if the table is partitioned."""
        return f"{self.folder}/{_PART}={_MAIN}"

    @property
    def bucketed(self) -> bool:
        return bool(self.table.distribution_key) and self.slices > 1

    def partitions(self, spark: SparkSession) -> dict[str, str]:
        """Map the SQL partition spec of each written partition to its directory."""
        load_spec = f"load_id = '{self.load_id}'"
        data_dir = self.data_folder
        if not self.table.partition_columns:
            return {load_spec: data_dir} if filesystem.exists(spark, data_dir) else {}
        subdirs = filesystem.find(
            spark,
            data_dir,
            "/".join(f"{name}=*" for name in self.table.partition_columns),
        )
        return {
            f"{load_spec}, {subdir.replace('/', ', ')}": f"{data_dir}/{subdir}"
            for subdir in subdirs
        }

    def count(self, spark: SparkSession) -> int:
        """Return the number of rows written."""
        if not filesystem.exists(spark, self.data_folder):
            return 0
        reader = spark.read.schema(self.table.ddl)
        return reader.parquet(
            filesystem.escape_glob(self.data_folder), recursiveFileLookup=True
        ).count()

    def write(self, rows: DataFrame, num_partitions: int | None = None) -> None:
        """Select the table's columns from `rows` by name and write them, using `num_partitions` tasks if given."""
        self._save(
            self._arranged(self._stored(rows, self.table.clock), num_partitions),
            self.data_folder,
        )

    def write_split(
        self,
        rows: DataFrame,
        side_output: StagedWrite,
        side_condition: str,
        num_partitions: int | None = None,
    ) -> None:
        """Write two outputs in one pass, routing rows that match the SQL `side_condition` to `side_output`.

        The side table must be unpartitioned and should receive few rows, because its files are moved.
        """
        spark, table = rows.sparkSession, self.table
        side_only_fields = [
            field
            for field in side_output.table.fields
            if field.name not in table.stored_columns
        ]
        extra_exprs = [
            f"CAST(IF({side_condition}, {f.name}, NULL) AS {f.type}) AS {f.name}"
            for f in side_only_fields
        ]
        extra_exprs.append(f"IF({side_condition}, {_SIDE}, {_MAIN}) AS {_PART}")
        # Use a null timestamp for side rows so they all land in one partition directory.
        timestamp_expr = table.clock and f"IF({side_condition}, NULL, {table.clock})"
        self._save(
            self._arranged(
                self._stored(rows, timestamp_expr, extra_exprs), num_partitions
            ),
            self.folder,
            [_PART],
        )
        for subdir in filesystem.find(
            spark, self.folder, f"{_PART}={_SIDE}{'/*' * len(table.partition_columns)}"
        ):
            filesystem.make_folder(spark, side_output.folder)
            filesystem.rename(spark, f"{self.folder}/{subdir}", side_output.data_folder)

    def _stored(
        self,
        rows: DataFrame,
        timestamp_expr: str | None,
        extra_exprs: Sequence[str] = (),
    ) -> DataFrame:
        """Project to the storage schema: declared columns, note columns (null if missing) and derived columns."""
        table = self.table
        missing_notes = {note.name for note in table.notes} - set(rows.columns)
        select_exprs = [
            f"CAST({'NULL' if field.name in missing_notes else f'`{field.name}`'} AS {field.type}) AS `{field.name}`"
            for field in table.fields + table.notes
        ]
        if timestamp_expr:
            select_exprs += [
                f"CAST({timestamp_expr} AS DATE) AS date",
                *[f"{unit}({timestamp_expr}) AS {unit}" for unit in table.periods],
            ]
        if table.sharded:
            select_exprs.append(
                f"{build_slice_sql(table.primary_key, self.slices)} AS shard"
            )
        return rows.selectExpr(*select_exprs, *extra_exprs)

    def _arranged(
        self, rows: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Repartition so that tasks cover non-overlapping sort key ranges within each slice."""
        table = self.table
        if num_partitions == KEEP_PARTITIONING:
            return rows
        if (
            num_partitions == 1
            or not num_partitions
            and table.sort_key
            and fits_one_task(rows)
        ):
            return rows.coalesce(1)
        if table.sort_key:
            range_keys = [
                key.asc_nulls_last()
                for key in get_range_partition_keys(
                    table, self.slices, table.columns[:3]
                )
            ]
            return (
                rows.repartitionByRange(num_partitions, *range_keys)
                if num_partitions
                else rows.repartitionByRange(*range_keys)
            )
        if num_partitions:
            return rows.repartition(num_partitions)
        finely_partitioned = {"day", "shard"} & set(table.partition_columns)
        return (
            rows.hint("rebalance", *table.partition_columns)
            if finely_partitioned
            else rows
        )

    def _save(
        self, rows: DataFrame, output_dir: str, split_by: Sequence[str] = ()
    ) -> None:
        table = self.table
        partition_cols = [*split_by, *table.partition_columns]
        sort_key = table.sort_key or table.clock
        if not self.bucketed:
            rows = (
                rows.sortWithinPartitions(*partition_cols, asc_nulls_last(sort_key))
                if sort_key
                else rows
            )
            rows.write.partitionBy(partition_cols).parquet(
                output_dir, compression=_COMPRESSION
            )
            return
        # Bucketed writes require saveAsTable. The table is external, so dropping it keeps the files.
        temp_table = f"playmart_draft_{uuid.uuid4().hex}"
        bucket_key = table.distribution_key
        writer = (
            rows.write.partitionBy(partition_cols)
            .bucketBy(self.slices, bucket_key)
            .sortBy(sort_key or bucket_key)
        )
        writer.saveAsTable(
            temp_table, format="parquet", path=output_dir, compression=_COMPRESSION
        )
        rows.sparkSession.sql(f"DROP TABLE {temp_table}")


def get_range_partition_keys(
    table: Table, slices: int, tiebreaker_cols: Sequence[str]
) -> list[Column]:
    """Return the range partitioning keys for a sorted table, to be ordered ascending with nulls last."""
    slice_keys = (
        [expr(build_slice_sql(table.distribution_key, slices))]
        if table.distribution_key and slices > 1
        else []
    )
    # The hash lets a skewed key, such as the unknown year, be split across files.
    return [*slice_keys, col(table.sort_key), F.hash(*tiebreaker_cols)]


def distinct_as_dealt(rows: DataFrame, table: Table, slices: int) -> DataFrame:
    """Deduplicate and range-partition rows in a single shuffle, for writing with `KEEP_PARTITIONING`."""
    range_keys = {
        f"_range{i}": key
        for i, key in enumerate(get_range_partition_keys(table, slices, rows.columns))
    }
    return (
        rows.withColumns(range_keys)
        .repartitionByRange(*map(asc_nulls_last, range_keys))
        .distinct()
        .drop(*range_keys)
    )


def build_slice_sql(key: str, slices: int) -> str:
    """Return the SQL expression for a key's slice, which matches its Spark bucket ID."""
    return f"pmod(hash({key}), {slices})"
