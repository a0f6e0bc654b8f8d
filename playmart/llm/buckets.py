"""Utilities for comparing rows within hash buckets without materialising pairs or collecting a whole bucket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    greatest,
    least,
    min_by,
    struct,
)

from playmart import scratch
from playmart.operators.joins import lookup

TILE_KEY = ("bucket", "low_block", "high_block")

# The prefilter bitmap has at most a million rows of 16 bytes, regardless of input size.
_PREFILTER_BITS = 1 << 26


def deduplicate_by_id(df: DataFrame, order_by: Column) -> DataFrame:
    """Return the row with the smallest `order_by` value for each non-null `id`."""
    payload = struct(*[name for name in df.columns if name != "id"])
    deduplicated = (
        df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(min_by(payload, order_by).alias("chosen"))
    )
    return deduplicated.select("id", "chosen.*")


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose `key` is not in `keys_df` before a join, using a broadcast bitmap of bounded size."""
    bit_index = f"pmod(xxhash64({key}), {_PREFILTER_BITS})"
    bits = expr(f"bit_or(shiftleft(1L, int({bit_index} % 64))) AS sieve_bits")
    bitmap = keys_df.groupBy(expr(f"{bit_index} DIV 64 AS sieve_word")).agg(bits)
    is_set = expr(
        f"sieve_word = {bit_index} DIV 64 AND bit_get(sieve_bits, int({bit_index} % 64)) = 1"
    )
    return df.join(broadcast(bitmap), is_set, "left_semi")


def regroup_by_anchor(members: DataFrame, min_size: int, folder: str) -> DataFrame:
    """Regroup rows of (`bucket`, `id`, ...) by `anchor`, dropping buckets smaller than `min_size`.

    A bucket's anchor is its most central member, the one with the largest sum of bucket sizes. The many
    buckets of a near-duplicate cluster usually select the same anchor, so they merge into one group.
    Ids that shared a bucket share an anchor, and each anchor belongs to its own group.
    """
    sizes = scratch.materialize(
        members.groupBy("bucket").count().filter(col("count") >= min_size), folder
    )
    eligible = lookup(
        scratch.materialize(prefilter_by_bitmap(members, sizes, "bucket"), folder),
        sizes,
        ["bucket"],
        spread_by=["id"],
    )
    centrality = F.sum("count").over(Window.partitionBy("id"))
    eligible = scratch.materialize(
        eligible.withColumn("centrality", centrality), folder
    )
    anchors = eligible.groupBy("bucket").agg(
        expr("min_by(id, (-centrality, id)) AS anchor")
    )
    anchored = lookup(
        eligible.select(*members.columns), anchors, ["bucket"], spread_by=["id"]
    )
    return anchored.drop("bucket").distinct()


def replicate_to_tiles(
    members: DataFrame, block_capacity: int, folder: str
) -> DataFrame:
    """Replicate rows of (`bucket`, `id`, `weight`, `clique`, ...) to the tiles in which they are compared.

    Each bucket is split into blocks with a total weight of about `block_capacity`, and a tile covers one
    or two blocks. Adds the `block` and `TILE_KEY` columns. Any two members are co-located in the tile of
    their two blocks, unless they have the same non-null `clique`. Those pairs need no comparison, so a
    bucket containing a single clique takes linear time.
    """
    members = members.withColumn("side", struct("bucket", "clique"))
    block_counts = members.groupBy("side").agg(
        ceil(F.sum("weight") / block_capacity).alias("blocks")
    )
    bucket_window = Window.partitionBy("side.bucket")
    layout = block_counts.select(
        "*",
        (
            F.sum("blocks").over(bucket_window.orderBy("side.clique")) - col("blocks")
        ).alias("first_block"),
        F.sum("blocks").over(bucket_window).alias("all_blocks"),
    )
    with_blocks = lookup(
        members, scratch.materialize(layout, folder), ["side"], spread_by=["id"]
    ).withColumns(
        {
            "block": expr("first_block + pmod(xxhash64(id), blocks)"),
            "skipped": expr("IF(clique IS NULL, 0, blocks)"),
        }
    )
    return (
        with_blocks.filter("all_blocks > skipped")
        .withColumn("other", expr("explode(sequence(0, all_blocks - skipped - 1))"))
        .withColumn("other", expr("IF(other < first_block, other, other + skipped)"))
        .select(
            *members.drop("side", "weight").columns,
            "block",
            least("block", "other").alias("low_block"),
            greatest("block", "other").alias("high_block"),
        )
    )
