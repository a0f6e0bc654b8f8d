"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path objects for a location."""
    # Looking up the fully qualified name takes one JVM call; dotted access takes one per component.
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute and with a scheme."""
    fs, path = resolve(spark, location)
    return fs.makeQualified(path).toString()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under `folder` that match a glob pattern."""
    fs, path = resolve(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (status.getPath().toString() for status in fs.globStatus(path) or ())
    return sorted("/".join(location.split("/")[-depth:]) for location in matches)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = resolve(spark, location)
    return fs.exists(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    fs, path = resolve(spark, location)
    fs.createNewFile(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and any missing parents."""
    fs, path = resolve(spark, location)
    fs.mkdirs(path)


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or folder within the same file system. The destination must not exist."""
    fs, path = resolve(spark, location)
    if not fs.rename(path, resolve(spark, new_location)[1]):
        raise OSError(f"cannot rename {location} to {new_location}")


def delete(spark: SparkSession, location: str) -> None:
    """Delete a folder recursively. Callers must only pass folders they created in this process."""
    fs, path = resolve(spark, location)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)
