"""Escape file names so that Spark, which skips names starting with `.` or `_`, can read any data file.

Hidden files are read from a copy with an escaped name and reported under their original name.
"""

from __future__ import annotations

import logging
import posixpath
import re
import shutil
import sys
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import ArrowInvalid, NativeFile
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, lit, replace, substr, try_url_decode, when

from playmart import filesystem
from playmart.operators.sizing import fills_all_cores

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

COMPRESSED = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

_ESCAPED = "~~"
_NAME_LENGTH = 80
_HIDDEN = re.compile(r"(\A|/)(\.|_[^/=]*(/|\Z))")
_UNSAFE = re.compile(r"(\A|/)([._~/]|\Z)|[:\\\x00-\x1f]|[^/]{80}")
# Metadata, checksum and temporary files that writers leave alongside the data.
_BOOKKEEPING = re.compile(
    r"(\A|/)(_temporary|_spark_metadata|_SUCCESS)(/|\Z)|\.(crc|tmp|_COPYING_)\Z"
)
_BEING_COPIED = re.compile(r"\._COPYING_(/|\Z)")
# Time limit for listing on the driver. Any remaining folders are listed on the executors.
_LISTING_SECONDS = 0.5


def original_path(path: Column) -> Column:
    """Decode an escaped relative path. Unescaped paths are returned unchanged."""
    decoded = try_url_decode(replace(substr(path, lit(len(_ESCAPED) + 1)), lit("/~")))
    return coalesce(when(path.startswith(_ESCAPED), decoded), path)


def readable_path(relative_path: str) -> str | None:
    """Return the path Spark can read: the original, the escaped mirror path if hidden, or None for non-data files."""
    if _HIDDEN.search(relative_path):
        return (
            None if _BOOKKEEPING.search(relative_path) else _escape_path(relative_path)
        )
    return None if _BEING_COPIED.search(relative_path) else relative_path


def unpack_archive(archive: DataFrame, root: str) -> str:
    """Write each archived `body` to its `path` under `root` on the executors and return the qualified root.

    A path is escaped if readers would skip or misread it, or if it would resolve outside the root. A file
    appears at its final path only once it is complete, and a retried task overwrites it.
    """
    spark = archive.sparkSession
    filesystem.make_folder(spark, root)
    uri = to_arrow_uri(spark, root)

    def write_files(rows: Iterable[Row]) -> None:
        fs, base_path = FileSystem.from_uri(uri)
        for path, body in rows:
            if any(
                re.search(pattern, path)
                for pattern in (_UNSAFE, COMPRESSED, _BOOKKEEPING)
            ):
                path = _escape_path(path).replace(".", "%2E")
            with _open_atomic_output(fs, f"{base_path}/{path}") as file:
                file.write(body.encode())

    files_df = archive.select("path", "body")
    if not fills_all_cores(archive):
        files_df = files_df.repartition(spark.sparkContext.defaultParallelism, "path")
    files_df.foreachPartition(write_files)
    return filesystem.qualify_path(spark, root)


def mirror_hidden_files(spark: SparkSession, root: str, mirror: str) -> None:
    """Copy hidden data files under `root` to `mirror`, unless an up-to-date copy already exists."""
    root_uri = to_arrow_uri(spark, root)
    mirror_uri = to_arrow_uri(spark, mirror)
    try:
        fs, base_path = FileSystem.from_uri(root_uri)
    except (ArrowInvalid, OSError) as error:
        log.warning(
            "cannot look for names that start with '.' or '_' in %s: %s", root, error
        )
        return
    folders, hidden_paths, deadline = (
        [base_path],
        [],
        time.monotonic() + _LISTING_SECONDS,
    )
    while folders and time.monotonic() < deadline:
        entries = fs.get_file_info(FileSelector(folders.pop(), allow_not_found=True))
        folders += [entry.path for entry in entries if not entry.is_file]
        hidden_paths += [
            entry.path
            for entry in entries
            if entry.is_file and _is_skipped(entry.path, base_path)
        ]

    def copy_files(rows: Iterable[Row]) -> None:
        src_fs, _ = FileSystem.from_uri(root_uri)
        dst_fs, mirror_base = FileSystem.from_uri(mirror_uri)
        for entry in src_fs.get_file_info([row.path for row in rows]):
            for src in (
                [entry]
                if entry.is_file
                else src_fs.get_file_info(FileSelector(entry.path, True, True))
            ):
                if src.is_file and _is_skipped(src.path, base_path):
                    dst = dst_fs.get_file_info(
                        f"{mirror_base}/{_escape_path(posixpath.relpath(src.path, base_path))}"
                    )
                    if not dst.is_file or dst.mtime_ns < src.mtime_ns:
                        with src_fs.open_input_file(
                            src.path
                        ) as reader, _open_atomic_output(dst_fs, dst.path) as writer:
                            shutil.copyfileobj(reader, writer)

    if folders or hidden_paths:
        spark.createDataFrame(
            [(path,) for path in folders + hidden_paths], "path string"
        ).foreachPartition(copy_files)


def _is_skipped(path: str, base_path: str) -> bool:
    relative_path = path.removeprefix(base_path).lstrip("/")
    return bool(_HIDDEN.search(relative_path)) and not _BOOKKEEPING.search(
        relative_path
    )


def _escape_path(path: str) -> str:
    """Percent-encode a whole path and split it into segments short enough for any file system."""
    encoded = quote(path, safe="")
    return _ESCAPED + "/~".join(
        encoded[i : i + _NAME_LENGTH] for i in range(0, len(encoded) + 1, _NAME_LENGTH)
    )


@contextmanager
def _open_atomic_output(files: FileSystem, path: str) -> Iterator[NativeFile]:
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    files.create_dir(folder)
    with files.open_output_stream(temp_path, compression=None) as file:
        yield file
    files.move(temp_path, path)


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert a location to a PyArrow file system URI, mapping Hadoop's `s3a:` scheme to `s3:`."""
    _, path = filesystem.resolve(spark, filesystem.qualify_path(spark, location))
    return re.sub(r"\As3a:", "s3:", path.toUri().toASCIIString())
