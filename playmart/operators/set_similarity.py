"""Exact Jaccard set-similarity join that uses triples of rare items as signatures.

Prefix filtering: with items ordered rarest first, two similar sets share several items within their
prefixes (Bayardo et al., 2007). If items are hashed into `m` classes, `2m + e` shared items yield at
least `e` same-class triples. Sets are therefore joined on those triples (Wang et al., 2016), or on
pairs if they are too small to guarantee three shared items. Even sets drawn from one short chart
rarely share a triple, and only pairs with at least `e` signature matches are compared in full.
Identical sets are deduplicated and matched through a single representative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    least,
    log2,
    pmod,
    sort_array,
    xxhash64,
)

from playmart import scratch
from playmart.operators.joins import lookup
from playmart.operators.repeats import set_fingerprint

_RARITY_LEVELS_PER_DOUBLING = 4
# Break ties between items of similar frequency by hash, so that prefixes stay short.
_TIE_BREAKS = 32


@scratch.tidy
def similar_sets(contents: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Find all pairs of owners with at least `min_size` items each and similarity of at least `threshold`.

    `contents` has one row per `owner` and `item`. Returns `owner_a` (the smaller), `owner_b`, their
    `shared` item count and their Jaccard `similarity` (intersection size over union size).
    """
    if not 0.5 <= threshold <= 1 or min_size < 2:
        raise ValueError(
            "the threshold must be from 0.5 to 1, and the least size 2 or more"
        )
    contents = scratch.materialize(contents)
    owners = scratch.materialize(
        contents.groupBy("owner")
        .agg(count("*").alias("size"), set_fingerprint(["item"]).alias("items"))
        .filter(f"size >= {min_size}")
    )
    # Use the smallest owner as the ID of each distinct set.
    distinct_sets = owners.groupBy("items", "size").agg(
        F.min("owner").alias("set_id"), count("*").alias("copies")
    )
    contents = contents.withColumnRenamed("owner", "set_id")
    members = scratch.materialize(
        lookup(contents, distinct_sets, ["set_id"], "left_semi", spread_by=["item"])
    )

    scored = _compute_exact_similarity(
        members, scratch.materialize(find_candidate_pairs(members, threshold))
    )
    identical = distinct_sets.filter("copies > 1").selectExpr(
        "set_id", "set_id", "size", "1D"
    )
    matches = scratch.materialize(
        scored.filter(col("similarity") >= threshold).union(identical)
    )

    set_owners = lookup(
        owners, distinct_sets, ["items", "size"], spread_by=["owner"]
    ).select("set_id", "owner")
    set_owners = scratch.materialize(set_owners)
    owner_matches = lookup(set_owners, matches, ["set_id"], spread_by=["owner"])
    return (
        lookup(
            owner_matches,
            set_owners.toDF("other_id", "other"),
            ["other_id"],
            spread_by=["owner"],
        )
        .filter("set_id <> other_id OR owner < other")
        .select(
            least("owner", "other").alias("owner_a"),
            greatest("owner", "other").alias("owner_b"),
            "shared",
            "similarity",
        )
    )


def _compute_exact_similarity(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the exact `shared` item count and Jaccard `similarity` of each candidate pair."""
    return (
        lookup(members, candidates, ["set_id"], spread_by=["item"])
        .join(members.toDF("other_id", "item"), ["other_id", "item"], "left_semi")
        .groupBy("set_id", "other_id", "both_sizes")
        .agg(count("*").alias("shared"))
        .selectExpr(
            "set_id",
            "other_id",
            "shared",
            "shared / (both_sizes - shared) AS similarity",
        )
    )


def find_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of sets with enough signature matches to potentially reach `threshold`.

    Takes (set_id, item) rows and returns (set_id, other_id, both_sizes).
    """

    def prefix_filter_sql(position_col: str, min_partner_size: str) -> str:
        """Build a SQL predicate for whether an item is in the prefix, given the minimum partner size."""
        min_overlap = (
            f"ceil({threshold / (1 + threshold)}D * (size + {min_partner_size}) - 1e-6)"
        )
        return (
            f"{position_col} < size - {min_overlap} + (width - 1) * classes + meetings"
        )

    # Two sets are joined in the size band of the smaller one. Sizes differ by at most a factor of two,
    # so each set probes its own band and the one below for smaller partners.
    prefixes = (
        _with_position_lower_bound(members)
        .selectExpr("*", "shiftleft(1L, length(bin(size)) - 1) AS own_band")
        .selectExpr("*", "explode(array(own_band, own_band DIV 2)) AS band")
        .selectExpr(
            "*",
            "greatest(band DIV 4, 1) AS classes",
            "greatest(band DIV 8, 1) AS meetings",
        )
        .selectExpr("*", "IF(band < 4, 2, 3) AS width")
        .filter(prefix_filter_sql("rarer", f"greatest(band, {threshold}D * size)"))
        .selectExpr("*", "pmod(hash(item), classes) AS class")
        .selectExpr("*", "struct(rarer, xxhash64(item) AS item) AS token")
    )
    signatures = (
        prefixes.groupBy(
            "set_id", "size", "band", "classes", "meetings", "width", "class"
        )
        .agg(sort_array(collect_list("token")).alias("tokens"))
        .selectExpr("*", "posexplode(tokens) AS (late_no, late)")
        .selectExpr("*", "posexplode(slice(tokens, 1, late_no)) AS (middle_no, middle)")
        .selectExpr(
            "*",
            "explode(IF(width = 2, array(middle), slice(tokens, 1, middle_no))) AS early",
        )
        .selectExpr(
            "set_id",
            "size",
            "meetings",
            "xxhash64(band, early.item, middle.item, late.item) AS signature",
            f"size < 2 * band AND {prefix_filter_sql('late.rarer', 'size')} AS as_smaller",
        )
    )
    signatures = scratch.materialize(signatures)
    probes = signatures.selectExpr(
        "signature", "set_id AS other_id", "size AS other_size"
    )
    return (
        lookup(
            probes,
            signatures.filter("as_smaller"),
            ["signature"],
            spread_by=["other_id"],
        )
        .filter("size < other_size OR size = other_size AND set_id < other_id")
        .filter("other_size <= 2 * size")
        .groupBy(
            "set_id", "other_id", "meetings", expr("size + other_size AS both_sizes")
        )
        .count()
        .filter("count >= meetings")
        .select("set_id", "other_id", "both_sizes")
    )


def _with_position_lower_bound(members: DataFrame) -> DataFrame:
    """Add `rarer`, a lower bound on each item's position in its set, without sorting any set."""
    level = floor(_RARITY_LEVELS_PER_DOUBLING * log2(count("*"))) * _TIE_BREAKS
    item_levels = members.groupBy("item").agg(
        (level + pmod(xxhash64("item"), _TIE_BREAKS)).alias("level")
    )
    with_levels = scratch.materialize(
        lookup(members, item_levels, ["item"], spread_by=["set_id"])
    )
    set_window = Window.partitionBy("set_id")
    positions = (
        with_levels.groupBy("set_id", "level")
        .count()
        .select(
            "set_id",
            "level",
            F.sum("count").over(set_window).alias("size"),
            (F.sum("count").over(set_window.orderBy("level")) - col("count")).alias(
                "rarer"
            ),
        )
    )
    return lookup(
        with_levels,
        scratch.materialize(positions),
        ["set_id", "level"],
        spread_by=["item"],
    )
