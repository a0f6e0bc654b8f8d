"""Entity resolution for artist ids that refer to the same artist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct

from playmart import scratch
from playmart.operators.components import find_connected_components
from playmart.operators.joins import lookup


@scratch.tidy
def artist_identity_groups(catalog: DataFrame) -> DataFrame:
    """Assign each artist id to a group of ids transitively connected by shared, non-empty names."""
    artist_names = catalog.selectExpr("artist_id", "nullif(artist_name, '') AS name")
    artist_names = scratch.materialize(
        artist_names.filter("artist_id IS NOT NULL").distinct()
    )
    # Linking each id to the minimum id for its name gives the same components as linking all pairs.
    min_ids = artist_names.groupBy("name").agg(F.min("artist_id").alias("first_id"))
    edges = lookup(artist_names, min_ids, ["name"], spread_by=["artist_id"]).select(
        "artist_id", "first_id"
    )
    roots = find_connected_components(edges).toDF("artist_id", "root")

    grouped = lookup(
        artist_names, roots, ["artist_id"], "left", spread_by=["name"]
    ).withColumn("group_id", coalesce("root", "artist_id"))
    group_stats = grouped.groupBy("group_id").agg(
        count_distinct("artist_id").alias("group_size"),
        count_distinct("name").alias("group_names"),
    )
    members = grouped.select("artist_id", "group_id").distinct()
    members_with_stats = lookup(
        members, scratch.materialize(group_stats), ["group_id"], spread_by=["artist_id"]
    )
    return members_with_stats.select(
        "artist_id", "group_id", "group_size", "group_names"
    )
