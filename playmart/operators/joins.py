"""Join helpers that handle skewed keys by broadcasting or salting."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playmart import scratch
from playmart.operators.sizing import fits_broadcast, get_shuffle_partitions
from playmart.session import cached

SALT = "_salt"

# Salting splits a hot bucket into parts no larger than a quarter of an average shuffle partition. With
# 32 buckets per partition, the required replication grows the lookup table by at most 25%.
_SALTS_PER_PARTITION = 4
_BUCKETS_PER_PARTITION = 32


@dataclass(frozen=True)
class SaltingPlan:
    """The hot hash buckets of a join key, grouped by the number of salt values each needs."""

    bucket: Column
    hot: Mapping[int, Sequence[int]]

    @classmethod
    def measure(cls, rows: DataFrame, join_keys: Sequence[str]) -> SaltingPlan:
        """Build a plan from row counts per key hash bucket. The histogram size depends only on the cluster."""
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        bucket = pmod(
            xxhash64(*join_keys), lit(num_partitions * _BUCKETS_PER_PARTITION)
        )
        counts = dict(rows.groupBy(bucket).count().collect())
        max_rows_per_salt = sum(counts.values()) / (
            num_partitions * _SALTS_PER_PARTITION
        )
        hot_buckets = defaultdict(list)
        for bucket_id, count in sorted(counts.items()):
            if count > max_rows_per_salt:
                # Round up to a power of two so each row is checked against only a few IN lists.
                hot_buckets[
                    2 ** math.ceil(math.log2(count / max_rows_per_salt))
                ].append(bucket_id)
        return cls(bucket, hot_buckets)

    def spread(self, rows: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Salt each row with a hash of `salt_cols`, which is deterministic across task retries."""
        return self._salted(rows, pmod(F.hash(*salt_cols), self._pieces()))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per possible salt value of its key."""
        return self._salted(table, explode(sequence(lit(0), self._pieces() - 1)))

    def _pieces(self) -> Column:
        cases = [
            f"WHEN _bucket IN ({', '.join(map(str, bucket_ids))}) THEN {n}"
            for n, bucket_ids in self.hot.items()
        ]
        return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else lit(1)

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        return rows.withColumn("_bucket", self.bucket).select(
            *rows.columns, salt.alias(SALT)
        )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    skewed_like: DataFrame | None = None,
    costly: bool = False,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with the same join key names and types.

    The table is broadcast if it is small enough. Otherwise both sides are shuffled, and hot keys are
    salted using the `spread_by` columns, which should vary within a key. `how` is inner, left,
    left_semi or left_anti.

    Detecting hot keys takes an extra pass over the key columns. To avoid computing `rows` twice, pass
    a cheaper DataFrame with a similar key distribution as `skewed_like`, or set `costly` to
    materialize `rows` in scratch storage first.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(on), how)
    if costly:
        rows = scratch.materialize(rows)
    salting = SaltingPlan.measure(rows if skewed_like is None else skewed_like, on)
    if not salting.hot:
        return rows.join(table, list(on), how)
    return (
        salting.spread(rows, spread_by)
        .join(salting.replicate(table), [*on, SALT], how)
        .drop(SALT)
    )


def lookup_distinct(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    skewed_like: DataFrame,
) -> DataFrame:
    """Deduplicate `rows` and join them as `lookup` does, using a single shuffle for both steps."""
    if fits_broadcast(table):
        return rows.distinct().join(broadcast(table), list(on), how)
    salting = SaltingPlan.measure(skewed_like, on)
    join_keys = [*on, SALT]
    deduplicated = salting.spread(rows, spread_by).repartition(*join_keys).distinct()
    return deduplicated.join(salting.replicate(table), join_keys, how).drop(SALT)


def lookup_columns(
    rows: DataFrame, table: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Look up several columns, such as both items of a pair, in a table keyed by its first column.

    Each non-key column of the table is added once for each of `columns`, as `<column>_<name>`.
    """
    joined = rows
    for column in columns:
        renamed = table.toDF(
            column, *[f"{column}_{name}" for name in table.columns[1:]]
        )
        joined = lookup(
            joined, renamed, [column], how, spread_by=columns, skewed_like=rows
        )
    return joined


@contextmanager
def repeated_lookup(
    rows: DataFrame, on: Sequence[str], *, spread_by: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins `rows` to successive lookup tables, for iterative algorithms.

    The rows are salted and repartitioned once, and stay cached until the context exits. Each join then
    shuffles only the lookup table.
    """
    salting = SaltingPlan.measure(rows, on)
    join_keys = [*on, SALT]
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    with cached(
        salting.spread(rows, spread_by).repartition(num_partitions, *join_keys)
    ) as partitioned:
        yield lambda table: partitioned.join(
            salting.replicate(table).hint("shuffle_hash"), join_keys
        ).drop(SALT)


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter a large table to reduce the shuffle when joining a small input, such as a delivery or micro-batch.

    If the key hashes of `rows` are small enough, they are broadcast to filter the table during the
    scan. Every matching table row is retained, including rows with null keys.
    """
    if fits_broadcast(table):
        return table
    dtypes = dict(table.dtypes)
    key_hash = expr(
        f"xxhash64({', '.join(f'CAST({name} AS {dtypes[name]})' for name in on)})"
    )
    distinct_hashes = rows.select(key_hash.alias("_wanted")).distinct()
    if not fits_broadcast(distinct_hashes):
        return table
    return table.join(
        broadcast(distinct_hashes), key_hash == col("_wanted"), "left_semi"
    )


def find_missing_rows(
    rows: DataFrame, existing: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in `existing`, using null-safe equality on the `on` columns."""
    return null_safe_anti_join(
        rows, prefilter_by_keys(existing.select(*on), rows, on), on
    )


def null_safe_anti_join(
    rows: DataFrame, existing: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run the anti join behind `find_missing_rows` directly, for a table that is already filtered."""
    renamed = existing.select(*on).toDF(*[f"_stored_{name}" for name in on])
    join_condition = expr(" AND ".join(f"{name} <=> _stored_{name}" for name in on))
    return rows.join(renamed, join_condition, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
