"""List a folder tree and read its small files on the executors.

Spark's file sources keep every file's status on the driver, which costs time and memory per file.
Here the listing is a DataFrame, and the driver only collects aggregates from it.
"""

from __future__ import annotations

import math
import sys
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from playmart import filesystem, scratch
from playmart.operators.joins import union_all
from playmart.session import file_isolated_session
from playmart.sources.file_names import to_arrow_uri, readable_path

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many files, Spark's built-in listing uses only a few megabytes and saves several jobs.
_FEW_FILES = 5000
# After this many entries, a task defers the subfolders it found to the next pass, which runs on all cores.
_ENTRIES_PER_TASK = 10_000
_BATCH_BYTES = 4 * 1024 * 1024


def has_many_files(spark: SparkSession, root: str) -> bool:
    """Return whether PyArrow can open the folder and it has enough files to justify distributed listing."""
    uri = to_arrow_uri(spark, root)
    threshold = _FEW_FILES
    try:
        fs, base_path = FileSystem.from_uri(uri)
        if fs.get_file_info(base_path).type != FileType.Directory:
            return False
    except (pa.ArrowInvalid, OSError):
        return False
    root_rdd = spark.sparkContext.parallelize([""], 1)
    return root_rdd.map(
        lambda folder: any(islice(_walk_folders(uri, [folder]), threshold, None))
    ).collect()[0]


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list each data `file`, relative to `root`, with its `length` and Spark-readable `path`.

    Empty files are excluded. The listing is materialized, so it does not change as new files land.
    """
    uri = to_arrow_uri(spark, root)
    budget = _ENTRIES_PER_TASK
    schema = pa.schema({"file": pa.string(), "path": pa.string(), "length": pa.int64()})

    def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_folders = [
            folder for batch in batches for folder in batch["file"].to_pylist()
        ]
        for entries in batched(_walk_folders(uri, start_folders, budget), budget):
            yield pa.RecordBatch.from_pylist(list(entries), schema)

    listing_dfs = []
    folders_df = spark.range(1, numPartitions=1).selectExpr("'' AS file")
    while True:
        entries_df = scratch.materialize(
            folders_df.mapInArrow(
                list_entries, "file string, path string, length bigint"
            ),
            dense=True,
        )
        listing_dfs.append(entries_df.filter("length IS NOT NULL"))
        pending_folders_df = entries_df.filter("length IS NULL").select("file")
        if pending_folders_df.isEmpty():
            return union_all(listing_dfs)
        folders_df = pending_folders_df.repartition(
            spark.sparkContext.defaultParallelism
        )


def read_whole_files(listing_df: DataFrame, root: str, num_tasks: int) -> DataFrame:
    """Read the `path` and `body` of the listed files, distributed round-robin across `num_tasks` tasks.

    The file-to-task assignments are persisted, so a retried task reads the same files.
    """
    spark = listing_df.sparkSession
    uri = to_arrow_uri(spark, root)
    manifest_path = f"{scratch.create_temp_folder(spark)}/shares"
    schema = pa.schema({"path": pa.string(), "content": pa.binary()})

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            rows, buffered_bytes = [], 0
            for row_no, row in enumerate(batch.to_pylist(), 1):
                with fs.open_input_file(f"{base_path}/{row['file']}") as file:
                    content = file.read()
                rows.append({"path": row["path"], "content": content})
                buffered_bytes += len(content)
                if buffered_bytes >= _BATCH_BYTES or row_no == len(batch):
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0

    paths_df = listing_df.select("file", "path")
    paths_df.repartition(num_tasks).write.options(**scratch.PARQUET_OPTIONS).parquet(
        manifest_path
    )
    manifest_df = (
        file_isolated_session(spark)
        .read.schema(paths_df.schema)
        .parquet(filesystem.escape_glob(manifest_path))
    )
    return manifest_df.mapInArrow(read_files, "path string, content binary").selectExpr(
        "path", "string(content) AS body"
    )


def _walk_folders(
    uri: str, start_folders: list[str], budget: float = math.inf
) -> Iterator[dict]:
    """Yield the files in all `start_folders`, recursing until `budget` entries are seen, then any unlisted folders."""
    fs, base_path = FileSystem.from_uri(uri)
    pending_folders = deque(start_folders)
    folders_listed = 0
    entries_seen = 0
    while pending_folders and (
        folders_listed < len(start_folders) or entries_seen < budget
    ):
        entries = fs.get_file_info(
            FileSelector(
                f"{base_path}/{pending_folders.popleft()}", allow_not_found=True
            )
        )
        folders_listed = folders_listed + 1
        entries_seen = entries_seen + len(entries)
        for entry in entries:
            relative_path = entry.path.removeprefix(base_path).lstrip("/")
            if entry.type == FileType.Directory:
                pending_folders.append(relative_path)
            elif entry.size and (path := readable_path(relative_path)):
                yield {"file": relative_path, "path": path, "length": entry.size}
    yield from ({"file": folder} for folder in pending_folders)
