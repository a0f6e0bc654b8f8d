"""Cluster near-duplicate embeddings, filtering candidates by binary codes and verifying by exact cosine.

1. Quantise each vector into codes and correction factors (see `binary_codes`).
2. Assign each code to several buckets with bit-sampling LSH, and split the buckets into tiles.
3. Within a tile, a pair is a candidate if the upper confidence bound of its estimate reaches the threshold.
4. Fetch full vectors only for candidate pairs. Each tile recomputes those pairs and emits a count and one
   link per vector, never the pairs themselves.

Comparisons are skipped within a dense cluster that is too large for a tile: vectors within half the
threshold angle of its centroid are all linked to each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    from_json,
    lit,
    posexplode,
    sqrt,
    when,
    xxhash64,
)

from playmart import scratch
from playmart.llm.binary_codes import (
    KEY_WORDS,
    QuantiserCache,
    generate_bucket_masks,
    l2_normalize,
)
from playmart.llm.buckets import (
    TILE_KEY,
    replicate_to_tiles,
    regroup_by_anchor,
    deduplicate_by_id,
)
from playmart.operators.components import find_connected_components
from playmart.operators.joins import lookup

VECTORS_PER_BLOCK = 2048

_ROUNDING_TOLERANCE = 1e-9
_LINKS_DDL = "id long, links long, root long"


def find_embedding_duplicates(
    embeddings: DataFrame,
    cosine: float = 0.95,
    false_negative_rate: float = 1e-4,
    seed: int = 0,
    block_vectors: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return `n_links`, `component_id` (the minimum id in its component) and `kept` for each `vec_id`.

    Linked `embedding`s always have a similarity of at least `cosine`. Bucketing and the confidence bound
    each miss a pair exactly at the threshold with probability `false_negative_rate`, regardless of table
    size, and miss closer pairs far less often. Vectors that are null, empty or zero, or contain a null or
    non-finite value, are never linked; nor are pairs of different dimensionality. Rows are deduplicated by
    id, keeping the vector with the smallest hash, and rows with a null id are dropped.
    """
    if not 0 < cosine <= 1:
        raise ValueError(f"not a cosine of near duplicates: {cosine}")
    quantisers = QuantiserCache(seed)
    df = embeddings.selectExpr("CAST(vec_id AS bigint) AS id", "embedding AS vector")
    with scratch.temporary_folder(embeddings.sparkSession) as folder:
        vectors = scratch.materialize(deduplicate_by_id(df, xxhash64("vector")), folder)
        codes = scratch.materialize(_encode(vectors, quantisers), folder)
        key_bits = (2 * codes.count() // block_vectors).bit_length()
        masks = generate_bucket_masks(key_bits, cosine, false_negative_rate, seed)
        candidate_filter = _CandidateFilter(
            quantisers, masks, cosine, NormalDist().inv_cdf(1 - false_negative_rate)
        )

        cliques = _find_cliques(
            _assign_buckets(codes, masks), vectors, cosine, block_vectors, folder
        )
        codes = scratch.materialize(
            codes.join(cliques.selectExpr("id", "root AS clique"), "id", "left"), folder
        )
        tiles = replicate_to_tiles(
            _assign_buckets(codes, masks).withColumn("weight", lit(1)),
            block_vectors,
            folder,
        )
        links = scratch.materialize(
            _find_links(tiles, vectors, candidate_filter), folder
        ).unionByName(cliques)

        link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
        roots = find_connected_components(links.select("id", "root"), folder).toDF(
            "id", "root"
        )
        components = (
            vectors.join(link_counts, "id", "left")
            .join(roots, "id", "left")
            .selectExpr(
                "id AS vec_id",
                "coalesce(links, 0) AS n_links",
                "coalesce(root, id) AS component_id",
            )
        )
        return scratch.materialize(components).withColumn(
            "kept", expr("vec_id = component_id")
        )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix. Null values become NaN."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _encode(vectors: DataFrame, quantisers: QuantiserCache) -> DataFrame:
    """Compute binary codes for finite, non-zero vectors, dropping all others."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().fill_null(0).to_numpy()
            for dimensions in np.unique(lengths[lengths > 0]).tolist():
                rows = batch.filter(lengths == dimensions)
                values = _to_matrix(rows["vector"])
                is_valid = np.isfinite(values).all(axis=1) & values.any(axis=1)
                if is_valid.any():
                    codes, factors = quantisers[dimensions].encode(
                        l2_normalize(values[is_valid])
                    )
                    ids = rows["id"].filter(is_valid)
                    row_dims = np.full(len(codes), dimensions, np.int32)
                    columns = {
                        "id": ids,
                        "dimensions": row_dims,
                        "code": list(codes),
                        "factors": list(factors),
                    }
                    yield pa.record_batch(columns)

    return vectors.mapInArrow(
        encode_batches,
        "id long, dimensions int, code array<long>, factors array<float>",
    )


def _assign_buckets(codes: DataFrame, masks: np.ndarray) -> DataFrame:
    """Explode each code into one row per mask, hashing the masked bits into a `bucket`."""
    mask_array = from_json(lit(str(masks.tolist())), "array<array<long>>")
    masked_bits = ", ".join(f"code[{word}] & mask[{word}]" for word in range(KEY_WORDS))
    exploded = codes.select("*", posexplode(mask_array).alias("mask_no", "mask"))
    return exploded.withColumn(
        "bucket", expr(f"xxhash64(mask_no, dimensions, {masked_bits})")
    ).drop("mask")


def _find_cliques(
    bucketed: DataFrame,
    vectors: DataFrame,
    cosine: float,
    skew_threshold: int,
    folder: str,
) -> DataFrame:
    """Return members of dense clusters in skewed buckets, with their in-cluster `links` and minimum cluster id."""
    members = bucketed.select("bucket", "id")
    if (
        members.groupBy("bucket")
        .count()
        .filter(col("count") > skew_threshold)
        .isEmpty()
    ):
        return members.selectExpr("id", "id AS links", "id AS root").limit(0)
    anchored = scratch.materialize(
        regroup_by_anchor(members, skew_threshold + 1, folder).join(vectors, "id"),
        folder,
    )
    anchors = anchored.filter("id = anchor").selectExpr("anchor", "vector AS centre")
    neighbours = scratch.materialize(
        _filter_by_anchor_cosine(anchored, anchors, cosine).drop("centre"), folder
    )
    centroids = (
        neighbours.select("anchor", posexplode("vector").alias("axis", "value"))
        .groupBy("anchor", "axis")
        .agg(avg("value").alias("mean"), count("*").alias("size"))
        .groupBy("anchor")
        .agg(
            expr("sort_array(collect_list((axis, mean))).mean AS centre"),
            F.max("size").alias("size"),
        )
    )
    within_radius = _filter_by_anchor_cosine(
        neighbours, centroids, math.cos(math.acos(cosine) / 2) + _ROUNDING_TOLERANCE
    )
    assignments = within_radius.groupBy("id").agg(
        expr("max_by(anchor, (size, anchor)) AS anchor")
    )
    assignments = scratch.materialize(assignments, folder)
    clique_stats = assignments.groupBy("anchor").agg(
        (count("*") - 1).alias("links"), F.min("id").alias("root")
    )
    return scratch.materialize(
        lookup(assignments, clique_stats, ["anchor"], spread_by=["id"]).drop("anchor"),
        folder,
    )


def _filter_by_anchor_cosine(
    members: DataFrame, centres: DataFrame, cosine: float
) -> DataFrame:
    """Keep members with at least `cosine` similarity to their anchor's centre, excluding numerically unsafe norms."""
    dot = "aggregate(zip_with({}, {}, (a, b) -> double(a) * b), 0D, (sum, x) -> sum + x)".format
    squared_norms = [expr(dot(name, name)) for name in ("vector", "centre")]
    norms = [
        when(squared_norm.between(1e-200, 1e200), sqrt(squared_norm))
        for squared_norm in squared_norms
    ]
    joined = lookup(members, centres, ["anchor"], spread_by=["id"])
    return joined.filter(expr(dot("vector", "centre")) >= cosine * norms[0] * norms[1])


@dataclass(frozen=True)
class _CandidateFilter:
    """Selects the pairs in a tile that need an exact cosine check, using only their binary codes."""

    quantisers: QuantiserCache
    masks: np.ndarray
    cosine: float
    deviations: float

    def doubtful_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of candidate pairs, excluding those covered by a clique or an earlier mask."""
        first_row = tile.slice(0, 1).to_pylist()[0]
        quantiser = self.quantisers[first_row["dimensions"]]
        ids = tile["id"].to_numpy()
        blocks = tile["block"].to_numpy()
        codes = _to_matrix(tile["code"])
        factors = _to_matrix(tile["factors"])
        low = np.flatnonzero(blocks == first_row["low_block"])
        high = np.flatnonzero(blocks == first_row["high_block"])
        estimates = (
            quantiser.decode(codes[low], factors[low], 0)
            @ quantiser.decode(codes[high], factors[high], 1).T
        )

        max_margin = self.deviations * quantiser.deviation(
            factors.min(), factors.min(), self.cosine
        )
        rows, columns = np.nonzero(estimates >= self.cosine - max_margin)
        left, right = low[rows], high[columns]
        margins = self.deviations * quantiser.deviation(
            factors[left, 0], factors[right, 1], self.cosine
        )
        cliques = pc.coalesce(tile["clique"], tile["id"]).to_numpy()
        is_candidate = (estimates[rows, columns] >= self.cosine - margins) & (
            cliques[left] != cliques[right]
        )
        is_candidate &= (blocks[left] != blocks[right]) | (ids[left] < ids[right])
        left = left[is_candidate]
        right = right[is_candidate]
        for mask in self.masks[: first_row["mask_no"]]:
            keys_differ = (
                (codes[left, :KEY_WORDS] ^ codes[right, :KEY_WORDS]) & mask
            ).any(axis=1)
            left = left[keys_differ]
            right = right[keys_differ]
        return left, right


def _find_links(
    tiles: DataFrame, vectors: DataFrame, candidate_filter: _CandidateFilter
) -> DataFrame:
    """Return each linked vector's number of `links` and the minimum id in its component, per tile."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.filter(
            np.bincount(
                np.concatenate(candidate_filter.doubtful_pairs(tile)),
                minlength=len(tile),
            )
            > 0
        )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        left, right = candidate_filter.doubtful_pairs(tile)
        unit_vectors = l2_normalize(_to_matrix(tile["vector"]))
        is_linked = (unit_vectors @ unit_vectors.T)[
            left, right
        ] >= candidate_filter.cosine
        left, right = left[is_linked], right[is_linked]
        ids = tile["id"].to_numpy()
        link_counts = np.bincount(np.concatenate((left, right)), minlength=len(tile))
        roots = ids[_connected_components(len(tile), left, right)]
        return pa.table({"id": ids, "links": link_counts, "root": roots}).filter(
            link_counts > 0
        )

    candidates = tiles.groupBy(*TILE_KEY).applyInArrow(
        filter_candidates, tiles.schema.toNullable()
    )
    return (
        candidates.join(vectors, "id")
        .groupBy(*TILE_KEY)
        .applyInArrow(verify_candidates, _LINKS_DDL)
    )


def _connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    labels = np.arange(num_nodes)
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
        labels = labels[labels]
    return labels
