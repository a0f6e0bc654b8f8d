"""Size estimates and thresholds used to choose between query plans."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_BYTE_SIZE = re.compile(r"(-?\d+)([kmgtp]?)b?")
_UNITS = ("", "k", "m", "g", "t", "p")


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a Spark size config value, such as `10MB` or `-1`, in bytes."""
    number, unit = _BYTE_SIZE.fullmatch(spark.conf.get(key).strip().lower()).groups()
    return int(number) * 1024 ** _UNITS.index(unit)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes for scans and greatly overestimates joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def file_count(df: DataFrame) -> int:
    """Return the number of input files, using the planner's existing file listing."""
    return len(df._jdf.inputFiles())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(df) <= get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's minimum input split size."""
    return estimate_size_bytes(df) <= get_conf_bytes(
        df.sparkSession, "spark.sql.files.openCostInBytes"
    )


def fills_all_cores(df: DataFrame) -> bool:
    """Return whether scanning the DataFrame gives every core a non-empty input split."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # Spark shrinks splits to use all cores, but that is only guaranteed to help if there are enough files.
    split_confs = [
        "maxPartitionBytes",
        *["openCostInBytes"] * (2 * file_count(df) >= cores),
    ]
    return estimate_size_bytes(df) >= cores * min(
        get_conf_bytes(spark, f"spark.sql.files.{name}") for name in split_confs
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a DataFrame that is too small to use every core. Call before expensive per-row work."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    min_split_bytes = get_conf_bytes(spark, "spark.sql.files.openCostInBytes")
    return (
        df.repartition(cores, *partition_cols)
        if estimate_size_bytes(df) < cores * min_split_bytes
        else df
    )
