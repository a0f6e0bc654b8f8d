"""Base classes for streaming jobs: table setup, checkpointing and per-micro-batch load ids."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from contextlib import nullcontext
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playmart import filesystem
from playmart.schema import STAGING_EVENTS, Table
from playmart.session import cached
from playmart.sources.files import stream_reader
from playmart.warehouse import Warehouse

_STARTED_MARKER_PREFIX = "_STARTED-"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in a folder and its subfolders as a stream."""
    reader = stream_reader(spark, max_files_per_batch).schema(schema)
    return reader.parquet(filesystem.escape_glob(folder), recursiveFileLookup=True)


def both_feeds(log_files: DataFrame, song_files: DataFrame) -> DataFrame:
    """Union the log and song file streams, flagged by `is_log`, so that they advance together."""
    logs_df = log_files.withColumn("is_log", lit(True))
    return logs_df.unionByName(song_files.withColumn("is_log", lit(False)))


class StreamJob(ABC):
    """A restartable job that writes a stream to warehouse tables, one micro-batch at a time.

    Subclasses set `name` and the `tables` they write. Jobs that read each batch only once or twice
    should disable `caches_batches`.
    """

    name: ClassVar[str]
    tables: ClassVar[tuple[Table, ...]]
    caches_batches: ClassVar[bool] = True

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        warehouse.create(*self.tables)

    def start(
        self, stream_df: DataFrame, checkpoint: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a `trigger_interval`, process the available input and stop.

        `checkpoint` must be on shared storage and stay the same across restarts.
        """
        load_id_prefix = f"{self.name}-{_get_checkpoint_start_time(self.warehouse.spark, checkpoint)}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) if self.caches_batches else nullcontext():
                self.apply(batch_df, f"{load_id_prefix}-{batch_id:010d}")
            self.look_ahead()

        self.look_ahead()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )

    def look_ahead(self) -> None:
        """Hook to expose input that the source cannot discover itself. Called at startup and after each batch."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before `foreachBatch`; filters applied here are pushed down to the source."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Write one micro-batch to the tables. Must be idempotent for a given load id."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""


class EventJob(StreamJob):
    """A job that reads the given `columns` from a stream of staged events."""

    columns: ClassVar[tuple[str, ...]] = tuple(STAGING_EVENTS.columns)

    def watch(self, folder: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Create the job's input stream from a landing folder of Parquet event files."""
        events_df = read_parquet_stream(
            self.warehouse.spark, folder, STAGING_EVENTS.ddl, max_files_per_batch
        )
        return events_df.select(*self.columns)


def _get_checkpoint_start_time(spark: SparkSession, checkpoint: str) -> str:
    """Return the time a checkpoint was first used, creating its marker file if needed.

    Batch ids restart at 0 with a new checkpoint. Prefixing them with this time keeps a job's load ids
    unique and makes them sort in write order.
    """
    if not filesystem.find(spark, checkpoint, f"{_STARTED_MARKER_PREFIX}*"):
        filesystem.touch(
            spark, f"{checkpoint}/{_STARTED_MARKER_PREFIX}{time.time_ns()}"
        )
    return filesystem.find(spark, checkpoint, f"{_STARTED_MARKER_PREFIX}*")[
        0
    ].removeprefix(_STARTED_MARKER_PREFIX)
