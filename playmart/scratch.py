"""Scratch space on shared storage, so that intermediate results survive executor loss.

Each folder is created under `spark.checkpoint.dir` with a random name and is deleted only by the
process that created it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from playmart import filesystem

# Scratch files are fully scanned soon after writing, so dictionary encoding and statistics are not worth the cost.
# Without dictionary encoding, file size is also a safer estimate for broadcast decisions.
PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
# For large datasets that are never broadcast, storage size matters more.
COMPACT_PARQUET_OPTIONS = {
    **PARQUET_OPTIONS,
    "parquet.enable.dictionary": "true",
    "compression": "zstd",
}

# The temporary folder of the innermost active `tidy` call.
_scoped_temp_folder: ContextVar[str | None] = ContextVar("tidy_folder", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's shared scratch root. A checkpoint directory is required except in local mode."""
    spark_context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if root:
        return root
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_root().name


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch root for local mode. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="playmart-", ignore_cleanup_errors=True)


def create_temp_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = filesystem.qualify_path(
        spark, f"{get_shared_root(spark)}/playmart-{uuid.uuid4().hex}"
    )
    fs, path = filesystem.resolve(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield an empty folder and delete it when the context exits."""
    folder = create_temp_folder(spark)
    try:
        yield folder
    finally:
        filesystem.delete(spark, folder)


def materialize(
    rows: DataFrame, folder: str | None = None, dense: bool = False
) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This avoids recomputation, truncates lineage and gives the planner an accurate size estimate.
    Outside `tidy` calls, the files remain until the application exits or `folder` is deleted.
    `dense` writes more compact files, but makes the planner underestimate the data size.
    """
    spark = rows.sparkSession
    path = f"{folder or _scoped_temp_folder.get() or create_temp_folder(spark)}/{uuid.uuid4().hex}"
    rows.write.options(
        **(COMPACT_PARQUET_OPTIONS if dense else PARQUET_OPTIONS)
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(filesystem.escape_glob(path))


def tidy[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to materialize its result and clean up its intermediate scratch files.

    At least one of the operator's arguments must be a DataFrame.
    """

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        input_df = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        with temporary_folder(input_df.sparkSession) as folder:
            token = _scoped_temp_folder.set(folder)
            try:
                result = operator(*args, **kwargs)
            finally:
                _scoped_temp_folder.reset(token)
            return materialize(result)

    return wrapper
