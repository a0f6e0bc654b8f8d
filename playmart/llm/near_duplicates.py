"""Near-duplicate document clustering using MinHash LSH.

1. A single pass computes a digest of each text's shingle set and one bucket key per band.
2. Documents with identical shingle sets collapse into one node, so exact duplicates are never compared.
3. Nodes that share a bucket are grouped under an anchor. Each group is split into blocks of bounded
   weight that all include the anchor. Pairs within a block are filtered by signature, then verified on
   the full sets. A block emits at most one edge per node rather than every matching pair.
4. In multi-block groups, nodes not yet connected to the anchor are compared against the other blocks,
   unless an exact similarity bound rules out a match.
5. Alternating large-star and small-star steps compute the connected components from the edges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from playmart import scratch
from playmart.llm.batches import iter_chunk_slices
from playmart.llm.buckets import (
    TILE_KEY,
    replicate_to_tiles,
    regroup_by_anchor,
    deduplicate_by_id,
    prefilter_by_bitmap,
)
from playmart.llm.minhash import MinHash
from playmart.operators.components import find_connected_components
from playmart.operators.joins import lookup

DOCUMENTS_PER_BLOCK = 500

# Documents with more shingles than this get a weight above 1, so block size is also bounded in bytes.
_SHINGLES_PER_WEIGHT = 1000
_WEIGHT_SQL = f"greatest(1, n_shingles / {_SHINGLES_PER_WEIGHT})"


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the minimum id in the cluster) and `kept` for each `doc_id`.

    Null, empty and blank texts have no shingles and never match. Long texts are not truncated. Rows that
    share an id are deduplicated to the one with the smallest text hash, and rows with a null id are
    omitted. `block_documents` controls task size and does not affect the result.
    """
    texts = docs.selectExpr(
        "CAST(doc_id AS bigint) AS id", "text", "xxhash64(text) AS version"
    )
    with scratch.temporary_folder(docs.sparkSession) as scratch_dir:
        sketches = scratch.materialize(
            deduplicate_by_id(_compute_sketches(texts, minhash), col("version")),
            scratch_dir,
        )
        representative = min_by(struct("id", "n_shingles", "bands"), "id").alias(
            "first"
        )
        nodes = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(representative)
            .select("digest", "first.*")
        )
        nodes = scratch.materialize(nodes, scratch_dir)
        roots = _roots(nodes, texts, minhash, block_documents, scratch_dir)
        digest_components = _with_component(nodes.select("digest", "id"), roots).drop(
            "id"
        )
        doc_components = lookup(
            sketches.drop("bands"),
            digest_components,
            ["digest"],
            "left",
            spread_by=["id"],
        ).selectExpr(
            "id AS doc_id", "n_shingles", "coalesce(component, id) AS component_id"
        )
        return scratch.materialize(doc_components).withColumn(
            "kept", expr("doc_id = component_id")
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the minimum id. Rows with a null id are all kept."""
    duplicate_ids = (
        find_near_duplicates(docs, minhash)
        .filter("NOT kept")
        .selectExpr("doc_id AS id")
    )
    keyed_docs = docs.select(
        col("doc_id").cast("bigint").alias("id"), struct("*").alias("row")
    )
    tiebreaker = struct(xxhash64("row.text"), to_json(col("row").dropFields("text")))
    deduplicated = deduplicate_by_id(
        keyed_docs.join(duplicate_ids, "id", "left_anti"), tiebreaker
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            digests = []
            signatures = np.empty((len(batch), minhash.hashes), np.uint32)
            for row, shingles in enumerate(minhash.shingle_sets(batch["text"])):
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles))
                signatures[row] = minhash.signature(shingles)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "version": batch["version"],
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "bands": pa.array(
                        list(minhash.band_keys(signatures)), pa.list_(pa.int64())
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "id long, version long, n_shingles long, digest binary, bands array<long>",
    )


def _roots(
    nodes: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_capacity: int,
    scratch_dir: str,
) -> DataFrame:
    """Map each matched `node` to the `root` of its connected component."""
    node_buckets = nodes.select("id", "n_shingles", explode("bands").alias("bucket"))
    members = scratch.materialize(
        regroup_by_anchor(node_buckets, 2, scratch_dir), scratch_dir
    )
    block_counts = members.groupBy("anchor").agg(
        expr(f"ceil(sum({_WEIGHT_SQL}) / {block_capacity}) AS blocks")
    )
    members = scratch.materialize(
        lookup(members, block_counts, ["anchor"], spread_by=["id"]), scratch_dir
    )
    texts = deduplicate_by_id(
        prefilter_by_bitmap(texts, members, "id").join(
            members.select("id"), "id", "left_semi"
        ),
        col("version"),
    )
    texts = scratch.materialize(texts.drop("version"), scratch_dir)

    block_sql = "explode(IF(id = anchor, sequence(0, blocks - 1), array(pmod(xxhash64(id), blocks)))) AS block"
    block_assignments = members.selectExpr("anchor", "id", "id AS component", block_sql)
    roots = find_connected_components(
        _find_links(block_assignments, ["anchor", "block"], texts, minhash), scratch_dir
    )

    large_group_members = members.filter("blocks > 1")
    if large_group_members.isEmpty():
        return roots
    tiles = replicate_to_tiles(
        _find_unresolved_members(
            large_group_members, roots, texts, minhash, scratch_dir
        ),
        block_capacity,
        scratch_dir,
    )
    return find_connected_components(
        roots.union(_find_links(tiles, TILE_KEY, texts, minhash)), scratch_dir
    )


def _find_links(
    assignments: DataFrame, tile_cols: Sequence[str], texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges from each `component` to the minimum component id it is connected to within a tile."""

    def find_tile_edges(members: pa.Table) -> pa.Table:
        labels = members["component"].to_numpy()
        merged_labels = minhash.merge_linked(
            list(minhash.shingle_sets(members["text"].combine_chunks())), labels
        )
        return pa.table(
            {
                "node": labels[merged_labels != labels],
                "root": merged_labels[merged_labels != labels],
            }
        )

    members = assignments.select(*tile_cols, "id", "component").join(texts, "id")
    return members.groupBy(*tile_cols).applyInArrow(
        find_tile_edges, "node long, root long"
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("id", "component"), "id", "left")
    return joined.withColumn("component", coalesce("component", "id"))


def _find_unresolved_members(
    members: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    scratch_dir: str,
) -> DataFrame:
    """Return members of large groups that may still match, marking the anchor's component as a clique.

    For an outlier (`stray`), a member outside that component, overlap with any new match is bounded by its
    `shared` shingles: those that also occur in other components. Most outliers differ because of unique
    edits, so they have too few shared shingles and are pruned without any comparison.
    """
    members = scratch.materialize(_with_component(members, roots), scratch_dir)
    anchor_components = members.filter("id = anchor").selectExpr(
        "anchor", "component AS home"
    )
    min_sizes = members.groupBy("anchor").agg(F.min("n_shingles").alias("smallest"))
    members = lookup(
        members,
        anchor_components.join(min_sizes, "anchor"),
        ["anchor"],
        spread_by=["id"],
    )
    members = scratch.materialize(
        members.withColumn("stray", expr("component <> home")), scratch_dir
    )

    nodes = members.groupBy("id").agg(
        F.min("component").alias("component"), F.max("stray").alias("stray")
    )
    exclusive_counts = _count_exclusive_shingles(
        nodes.join(texts, "id"), minhash, scratch_dir
    )
    outliers = members.filter("stray").join(exclusive_counts, "id", "left")
    candidates = outliers.withColumn(
        "shared", expr("n_shingles - ifnull(count, 0)")
    ).filter(
        f"100 * shared >= {minhash.percent} * (n_shingles + greatest(smallest, shared) - shared)"
    )
    candidates = scratch.materialize(candidates.select(members.columns), scratch_dir)
    anchors = candidates.select("anchor").distinct()
    connected_members = lookup(
        members.filter("NOT stray"), anchors, ["anchor"], "left_semi", spread_by=["id"]
    )
    return candidates.unionByName(connected_members).selectExpr(
        "anchor AS bucket",
        "id",
        "component",
        f"{_WEIGHT_SQL} AS weight",
        "IF(stray, NULL, home) AS clique",
    )


def _count_exclusive_shingles(
    nodes: DataFrame, minhash: MinHash, scratch_dir: str
) -> DataFrame:
    """Return each outlier's `id` and the `count` of its shingles that occur in no other component."""

    def preaggregate_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate shingle occurrences within each chunk.

        A shingle found in several components is emitted once with a null component. Otherwise, its first
        occurrence and every occurrence in an outlier are emitted.
        """
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"])
        ):
            shingle_sets = list(minhash.shingle_sets(chunk["text"]))
            shingles, sizes = np.concatenate(shingle_sets).view(np.int64), [
                len(doc_shingles) for doc_shingles in shingle_sets
            ]
            ids, components, is_outlier = (
                np.repeat(np.array(chunk[name]), sizes)
                for name in ("id", "component", "stray")
            )
            _, first_indices, codes = np.unique(
                shingles, return_index=True, return_inverse=True
            )
            is_shared = (
                np.bincount(codes, components != components[first_indices][codes]) > 0
            )[codes]
            emit_mask = is_outlier & ~is_shared
            emit_mask[first_indices] = True
            columns = [
                shingles,
                pa.array(components, mask=is_shared),
                pa.array(ids, mask=is_shared | ~is_outlier),
            ]
            yield pa.record_batch(columns, ["shingle", "component", "id"]).filter(
                emit_mask
            )

    occurrences = scratch.materialize(
        nodes.mapInArrow(
            preaggregate_shingles, "shingle long, component long, id long"
        ),
        scratch_dir,
    )
    is_exclusive = expr(
        "count(component) = count(*) AND min(component) = max(component) AS confined"
    )
    exclusive_shingles = (
        occurrences.groupBy("shingle").agg(is_exclusive).filter("confined")
    )
    return (
        occurrences.filter("id IS NOT NULL")
        .join(exclusive_shingles, "shingle", "left_semi")
        .groupBy("id")
        .count()
    )
