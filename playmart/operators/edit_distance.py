"""Exact edit-distance join on two text columns, allowing two edits in total, without a cross join.

Two edits can be split three ways: both in the first text, both in the second, or one in each. Each split
leaves an unchanged part that serves as a blocking key: the whole other text, or a prefix or suffix of each
text. Most blocks are small and are compared directly. A skewed block, such as a prolific artist's, is
split by deletion variants: strings within k edits become equal after deleting at most k characters from
each (Mor and Fraenkel, 1982). Short strings can skew these sub-blocks too, so they are measured and salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr

from playmart import scratch
from playmart.operators.joins import SALT, SaltingPlan, lookup
from playmart.operators.sizing import get_shuffle_partitions

MAX_EDITS = 2

# Comparing a row with this many others costs about as much as shuffling its deletion variants. A block
# is skewed if it needs more comparisons than one with this many rows on each side.
SKEWED_BLOCK_THRESHOLD = 256

_EDIT_SPLITS = ((2, 0), (0, 2), (1, 1))


def fuzzy_join(
    probes: DataFrame,
    targets: DataFrame,
    probe_cols: tuple[str, str],
    target_cols: tuple[str, str],
    skew_threshold: int = SKEWED_BLOCK_THRESHOLD,
) -> DataFrame:
    """Join probes to targets where `distance`, the summed edit distance of both text columns, is at most 2.

    An edit inserts, deletes or replaces one code point. Rows must be distinct, text columns must be
    non-null, and the two sides must not share column names. Both sides are read more than once.
    """
    probe_blocks = _explode_blocking_keys(probes, probe_cols, length_slack=1)
    target_blocks = _explode_blocking_keys(targets, target_cols, length_slack=0)

    oversized_blocks = scratch.materialize(
        _find_oversized_blocks(probe_blocks, target_blocks, skew_threshold**2)
    )
    join_keys = ["_block"]
    if not oversized_blocks.isEmpty():
        probe_blocks = _split_skewed_blocks(probe_blocks, probe_cols, oversized_blocks)
        target_blocks = _split_skewed_blocks(
            target_blocks, target_cols, oversized_blocks
        )
        salting = SaltingPlan.measure(probe_blocks, join_keys)
        join_keys = [*join_keys, SALT]
        probe_blocks = salting.spread(probe_blocks, probe_cols)
        target_blocks = salting.replicate(target_blocks)

    # levenshtein returns -1 when the distance exceeds its threshold.
    distance_exprs = [
        f"nullif(levenshtein({a}, {b}, {MAX_EDITS}), -1)"
        for a, b in zip(probe_cols, target_cols)
    ]
    return (
        probe_blocks.drop("_edits")
        .join(target_blocks.drop("_edits").hint("merge"), join_keys)
        .selectExpr(
            *probes.columns,
            *targets.columns,
            f"{' + '.join(distance_exprs)} AS distance",
        )
        .filter(f"distance <= {MAX_EDITS}")
        .distinct()
    )


def _find_oversized_blocks(
    probe_blocks: DataFrame, target_blocks: DataFrame, max_cost: int
) -> DataFrame:
    """Find blocks with more than `max_cost` comparisons or rows. `_crowded` is false for one-sided blocks."""
    probes = probe_blocks.selectExpr("_block", "true AS probe")
    return (
        probes.union(target_blocks.selectExpr("_block", "false"))
        .groupBy("_block")
        .agg(
            expr("double(count_if(probe)) * count_if(NOT probe) AS pairs"),
            count("*").alias("rows"),
        )
        .filter(f"greatest(pairs, rows) > {max_cost}")
        .selectExpr("_block", "pairs > 0 AS _crowded")
    )


def _explode_blocking_keys(
    df: DataFrame, text_cols: tuple[str, str], length_slack: int
) -> DataFrame:
    """Emit one row per blocking key (`_block`), with the `_edits` that block allows in each text column."""
    stack_args = []
    for edit_split in _EDIT_SPLITS:
        first, second = (
            _segment_hashes_sql(text_col, n, length_slack)
            for text_col, n in zip(text_cols, edit_split)
        )
        stack_args.append(
            f"array{edit_split}, {_hash_product_sql(first, second, seed=str(edit_split[0]))}"
        )
    stacked = df.selectExpr(
        "*", f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (_edits, _keys)"
    )
    return stacked.selectExpr(*df.columns, "_edits", "explode(_keys) AS _block")


def _segment_hashes_sql(text_col: str, max_edits: int, length_slack: int) -> str:
    """Build SQL that hashes segments of a string, at least one of which is unchanged by `max_edits` edits.

    A single edit leaves the first or last half intact. The matching string may be one character longer
    or shorter, so one side of the join also hashes the halves for those lengths.
    """
    if max_edits == 0:
        return f"array(xxhash64({text_col}))"
    if max_edits > 1:
        return "array(0L)"
    half_lengths = [
        f"int((length({text_col}) + {delta}) DIV 2)"
        for delta in sorted({-length_slack, length_slack})
    ]
    hashes = [
        f"xxhash64('{side}', {side}({text_col}, {length}))"
        for length in half_lengths
        for side in ("left", "right")
    ]
    return f"array({', '.join(hashes)})"


def _split_skewed_blocks(
    blocks: DataFrame, text_cols: tuple[str, str], oversized_blocks: DataFrame
) -> DataFrame:
    """Split skewed blocks into one sub-block per deletion variant, and drop oversized one-sided blocks."""
    flagged = lookup(blocks, oversized_blocks, ["_block"], "left", spread_by=text_cols)
    first, second = (
        _deletion_variants_sql(text_col, f"_edits[{i}]")
        for i, text_col in enumerate(text_cols)
    )
    sub_blocks = (
        flagged.filter("_crowded")
        .repartition(get_shuffle_partitions(blocks.sparkSession), *text_cols)
        .withColumns({"_first": expr(first), "_second": expr(second)})
        .withColumn(
            "_block",
            explode(expr(_hash_product_sql("_first", "_second", seed="_block"))),
        )
    )
    return (
        flagged.filter("_crowded IS NULL")
        .select(*blocks.columns)
        .union(sub_blocks.select(*blocks.columns))
    )


def _deletion_variants_sql(text_col: str, max_edits: str) -> str:
    """Build SQL that hashes every variant of a string with up to `max_edits` characters deleted.

    A position past the end of the string means no deletion.
    """
    past_end = f"length({text_col}) + 1"
    variant = f"concat(left({text_col}, i - 1), substr({text_col}, i + 1, j - i - 1), substr({text_col}, j + 1))"
    second_positions = f"sequence(IF({max_edits} > 1, least(i + 1, {past_end}), {past_end}), {past_end})"
    first_positions = f"sequence(IF({max_edits} > 0, 1, {past_end}), {past_end})"
    variant_hashes = f"transform({first_positions}, i -> transform({second_positions}, j -> xxhash64({variant})))"
    return f"array_distinct(flatten({variant_hashes}))"


def _hash_product_sql(first: str, second: str, seed: str) -> str:
    return f"flatten(transform({first}, x -> transform({second}, y -> xxhash64({seed}, x, y))))"
