"""Parquet tables in the Spark catalog with atomic writes.

Every write goes to a new folder, `<location>/<table>/<load id>/<write time>/`, and becomes visible
only when the finished folder is added to the table as a partition. Files are immutable, so
readers, retried tasks and interrupted jobs cannot interfere with each other. A table supports one
writer at a time.
"""

from __future__ import annotations

import hashlib
import logging
import re
import time
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, takewhile
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from playmart import filesystem, scratch
from playmart.config import EtlConfig
from playmart.operators.sizing import get_shuffle_partitions
from playmart.schema import Table
from playmart.warehouse.drafts import StagedWrite
from playmart.warehouse.pruning import in_load

log = logging.getLogger(__name__)

_COMMITTED = "_COMMITTED"
# Write log, grouped by day so that the latest writes can be found without a full listing.
_DIARY = "_DIARY"
_DAY_NS = 86_400 * 10**9
_DROPPED = "DROPPED"
_SLICES = "_SLICES-"
_SNAPSHOT = "snapshot"
_REWRITE = "rewrite"
_LOAD_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_PARTITIONS_PER_STATEMENT = 500

# Folders of the writes started by this process, which are the only warehouse folders it may delete.
_own_folders: set[str] = set()


class Warehouse:
    """A database of declared tables at one location.

    Besides its declared columns, a table has its metadata columns (`notes`), the partition column
    `load_id`, its own partition columns and, if `clock` is set, a `date` column for Parquet data
    skipping. `read` omits these by default; they are visible in SQL.

    Tables with a distribution key share the same bucket count, `slices`. That count is fixed on first
    use and defaults to the session's shuffle partitions. Within a bucket, each file of a write
    covers its own range of the table's sort key.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        slices: int | None = None,
    ):
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)
        self._wanted_slices = slices
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.database = database or f"playmart_{digest[:12]}"
        if not re.fullmatch(r"\w+", self.database):
            raise ValueError(f"not a database name: {self.database!r}")
        statement = f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :folder"
        spark.sql(statement, {"folder": self.location})
        if (
            database
            and unquote(spark.catalog.getDatabase(database).locationUri)
            != self.location
        ):
            raise ValueError(
                f"the database {database} exists already, but not at {self.location}"
            )

    @classmethod
    def of(cls, spark: SparkSession, config: EtlConfig) -> Warehouse:
        """Open the warehouse specified by a configuration."""
        return cls(spark, config.warehouse, config.database, config.slices)

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, *tables: Table, slices: int | None = None
    ) -> Warehouse:
        """Create a temporary warehouse with the given empty tables. Its files last until the application ends."""
        warehouse = cls(spark, scratch.create_temp_folder(spark), slices=slices)
        warehouse.create(*tables)
        return warehouse

    @cached_property
    def slices(self) -> int:
        """The number of hash buckets, persisted for all later sessions."""
        markers = filesystem.find(self.spark, self.location, f"{_SLICES}*")
        if not markers:
            slices = self._wanted_slices or get_shuffle_partitions(self.spark)
            filesystem.touch(self.spark, f"{self.location}/{_SLICES}{slices}")
            return slices
        slices = int(markers[0].removeprefix(_SLICES))
        if self._wanted_slices not in (None, slices):
            raise ValueError(f"the warehouse at {self.location} has {slices} slices")
        return slices

    def name_of(self, table: Table) -> str:
        """Return the table's qualified SQL name."""
        return f"{self.database}.`{table.name}`"

    def create(self, *tables: Table) -> None:
        """Create the tables if they do not exist.

        Without a metastore, the catalog is lost when the session ends. A table that an earlier session
        wrote at this location is then registered again, with its committed writes.
        """
        for table in tables:
            table_name = self.name_of(table)
            if self.spark.catalog.tableExists(table_name):
                continue
            if not (writes := self.writes(table)):
                self._declare(table, table_name)
                continue
            # Use a temporary name until all partitions are registered.
            temp_name = f"{self.database}.{table.name}_{time.time_ns()}"
            self._declare(table, temp_name)
            self._add_partitions(temp_name, writes)
            self.spark.sql(f"ALTER TABLE {temp_name} RENAME TO {table_name}")

    def create_views(self, *tables: Table) -> None:
        """Create a temporary view of each table's declared columns under its unqualified name."""
        for table in tables:
            self.read(table).createOrReplaceTempView(f"`{table.name}`")

    def drop(self, *tables: Table) -> list[str]:
        """Permanently drop the tables if they exist. Return the data folders that `sweep` could not delete."""
        for table in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name_of(table)}")
            if filesystem.exists(self.spark, self._folder(table)):
                self.stamp(table, _DROPPED, time.time_ns())
        return self.sweep(*tables)

    def sweep(self, *tables: Table) -> list[str]:
        """Delete the data of dropped, rewritten and failed writes made by this process.

        Files from earlier runs are never deleted. Their folders are returned for manual cleanup.
        """
        skipped_folders = []
        for table in tables:
            active_folders = {write.folder for write in self.writes(table)}
            for relative_path in filesystem.find(
                self.spark, self._folder(table), "*/*/{part=*,_temporary}"
            ):
                data_folder = self._folder(table, relative_path)
                write_folder = data_folder.rpartition("/")[0]
                if write_folder in active_folders:
                    continue
                if write_folder in _own_folders:
                    filesystem.delete(self.spark, data_folder)
                else:
                    skipped_folders.append(data_folder)
        return skipped_folders

    def read(
        self, table: Table, where: Column | str | None = None, notes: bool = False
    ) -> DataFrame:
        """Read a table's declared columns and optionally its `notes`. `where` may use any column; see `pruning`."""
        # The planner estimates the table's size from its files only when there is a partition filter.
        df = self.spark.table(self.name_of(table)).filter("load_id IS NOT NULL")
        return (df if where is None else df.filter(where)).select(
            table.stored_columns if notes else table.columns
        )

    def history(self, table: Table) -> Iterator[StagedWrite]:
        """Lazily yield the committed writes that currently make up a table, newest first."""
        dropped_at = self.stamped(table, _DROPPED)
        for day in reversed(
            filesystem.find(self.spark, self._folder(table, _DIARY), "*")
        ):
            for entry in reversed(
                filesystem.find(self.spark, self._folder(table, _DIARY, day), "*")
            ):
                timestamp_ns, _, load_id = entry.partition("-")
                if int(timestamp_ns) < dropped_at:
                    return
                write = self._write_at(table, load_id, int(timestamp_ns))
                if filesystem.exists(self.spark, f"{write.folder}/{_COMMITTED}"):
                    yield write
                    if load_id == _REWRITE:
                        return

    def writes(self, table: Table, after: int = 0) -> list[StagedWrite]:
        """Return a table's current writes, oldest first, optionally only those `after` a timestamp."""
        return list(takewhile(lambda write: write.time > after, self.history(table)))[
            ::-1
        ]

    def written_at(self, table: Table, load_id: str) -> int:
        """Return a load's write timestamp, or 0 if it is not committed."""
        return max(
            (
                write.time
                for write in self._committed(table, _validate_load_id(load_id))
            ),
            default=0,
        )

    def has_load(self, table: Table, load_id: str) -> bool:
        """Return whether a load was committed, completing the commit if it was interrupted."""
        writes = self._committed(table, _validate_load_id(load_id))
        self._add_partitions(self.name_of(table), self._not_rewritten(table, writes))
        return bool(writes)

    def stamp(self, table: Table, name: str, timestamp_ns: int) -> None:
        """Persist a named marker that applies to a table's writes up to `timestamp_ns`."""
        filesystem.touch(self.spark, self._folder(table, f"_{name}", str(timestamp_ns)))

    def stamped(self, table: Table, name: str) -> int:
        """Return the named marker's latest timestamp since the table was last dropped, or 0 if there is none."""
        latest = max(
            map(int, filesystem.find(self.spark, self._folder(table, f"_{name}"), "*")),
            default=0,
        )
        return (
            latest if name == _DROPPED or latest > self.stamped(table, _DROPPED) else 0
        )

    def next_id(self, table: Table) -> int:
        """Return the next surrogate key. Keys increase across loads, so the latest non-empty load has the maximum."""
        for write in self.history(table):
            max_id = (
                self.read(table, in_load(write.load_id))
                .selectExpr(f"max({table.identity})")
                .first()[0]
            )
            if max_id is not None:
                return max_id + 1
        return 0

    def append(self, table: Table, rows: DataFrame, load_id: str) -> DataFrame:
        """Append rows by column name as one load, and return that load as stored.

        Appends are idempotent: repeating a `load_id` keeps the original rows and computes nothing,
        so job restarts and replayed micro-batches are safe. Surrogate keys supplied by the caller
        must start at `next_id` or above.
        """
        if not self.has_load(table, load_id):
            staged_write = self.draft(table, load_id)
            staged_write.write(rows)
            self.commit(staged_write)
        return self.read(table, in_load(load_id))

    def draft(self, table: Table, load_id: str) -> StagedWrite:
        """Create a staged write for a load, for callers that write now and `commit` later."""
        return self._new_write(table, _validate_load_id(load_id))

    def commit(self, *staged_writes: StagedWrite) -> None:
        """Publish staged writes in order, skipping any whose load is already committed."""
        for write in staged_writes:
            if not self.has_load(write.table, write.load_id):
                self._publish(write)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite a table that is never appended to. `rows` may be derived from its current contents.

        Only the partitions present in `rows`, such as months or shards, are replaced, one at a time.
        """
        staged_write = self._new_write(table, _SNAPSHOT)
        staged_write.write(rows)
        for spec, folder in self._publish(staged_write).items():
            statement = f"ALTER TABLE {self.name_of(table)} PARTITION ({spec}) SET LOCATION :folder"
            self.spark.sql(statement, {"folder": folder})

    def rewrite(
        self, table: Table, rows: DataFrame, num_tasks: int | None = None
    ) -> None:
        """Atomically replace all loads of an appended table with `rows`.

        The old load ids are retained, so replaying one is still a no-op.
        """
        staged_write = self._new_write(table, _REWRITE)
        staged_write.write(rows, num_tasks)
        # If interrupted between these steps, `create` registers either all the old writes or the new one.
        self.spark.sql(f"DROP TABLE {self.name_of(table)}")
        self._seal(staged_write)
        self.create(table)

    def _folder(self, table: Table, *path_parts: str) -> str:
        return "/".join((self.location, table.name, *path_parts))

    def _declare(self, table: Table, name: str) -> None:
        columns = [
            f"`{field.name}` {field.type}" for field in table.fields + table.notes
        ]
        columns += ["date date"] * bool(table.clock) + ["load_id string"]
        columns += [f"{column} int" for column in table.partition_columns]
        statement = (
            f"CREATE TABLE {name} ({', '.join(columns)}) USING parquet LOCATION :folder"
        )
        statement += (
            f" PARTITIONED BY ({', '.join(['load_id', *table.partition_columns])})"
        )
        if table.distribution_key and self.slices > 1:
            statement += (
                f" CLUSTERED BY ({table.distribution_key}) INTO {self.slices} BUCKETS"
            )
        self.spark.sql(statement, {"folder": self._folder(table)})

    def _write_at(self, table: Table, load_id: str, timestamp_ns: int) -> StagedWrite:
        slices = self.slices if table.distribution_key or table.sharded else 1
        return StagedWrite(
            table, load_id, self._folder(table, load_id, str(timestamp_ns)), slices
        )

    def _new_write(self, table: Table, load_id: str) -> StagedWrite:
        staged_write = self._write_at(table, load_id, time.time_ns())
        _own_folders.add(staged_write.folder)
        return staged_write

    def _seal(self, write: StagedWrite) -> None:
        entry_path = self._folder(
            write.table,
            _DIARY,
            str(write.time // _DAY_NS),
            f"{write.time}-{write.load_id}",
        )
        filesystem.touch(self.spark, entry_path)
        filesystem.touch(self.spark, f"{write.folder}/{_COMMITTED}")
        log.info("stored %s, load %s", write.table.name, write.load_id)

    def _publish(self, write: StagedWrite) -> dict[str, str]:
        self._seal(write)
        return self._add_partitions(self.name_of(write.table), [write])

    def _committed(self, table: Table, load_id: str) -> list[StagedWrite]:
        """Return a load's writes committed since the table was last dropped, oldest first."""
        markers = filesystem.find(
            self.spark, self._folder(table), f"{load_id}/*/{_COMMITTED}"
        )
        dropped_at = self.stamped(table, _DROPPED) if markers else 0
        writes = sorted(
            (int(ts), load) for load, ts, _ in (marker.split("/") for marker in markers)
        )
        return [
            self._write_at(table, load, ts) for ts, load in writes if ts > dropped_at
        ]

    def _not_rewritten(
        self, table: Table, writes: list[StagedWrite]
    ) -> list[StagedWrite]:
        rewrites = self._committed(table, _REWRITE) if writes else []
        return [
            write for write in writes if not rewrites or write.time >= rewrites[-1].time
        ]

    def _add_partitions(self, name: str, writes: list[StagedWrite]) -> dict[str, str]:
        """Register any missing partitions of `writes` with the named table, and return all their partitions."""
        partitions = {
            spec: folder
            for write in writes
            for spec, folder in write.partitions(self.spark).items()
        }
        for chunk in batched(partitions.items(), _PARTITIONS_PER_STATEMENT):
            clauses = " ".join(
                f"PARTITION ({spec}) LOCATION :folder{i}"
                for i, (spec, _) in enumerate(chunk)
            )
            folders = {f"folder{i}": folder for i, (_, folder) in enumerate(chunk)}
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clauses}", folders)
        return partitions


def _validate_load_id(load_id: str) -> str:
    """Return the load id after checking that it is not reserved and is safe to use in paths and SQL."""
    if not _LOAD_ID.fullmatch(load_id) or load_id in (_SNAPSHOT, _REWRITE):
        raise ValueError(f"not a load id: {load_id!r}")
    return load_id
