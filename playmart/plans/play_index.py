"""An index from songs to the loads containing their plays, so backfilling a new song avoids a full scan.

The index has one row per song and load, and is compacted into a single write every few batches.
Compaction collapses a song played in many loads into one wildcard row that matches all loads. The
index therefore grows with the number of songs rather than with time, and has no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, xxhash64

from playmart.plans.star import SONG_KEY
from playmart.schema import Table, fields
from playmart.warehouse import Warehouse
from playmart.warehouse.pruning import in_load

_INDEXED_MARKER = "INDEXED"
_MAX_WRITES_BEFORE_COMPACTION = 8
_MAX_LOADS_PER_SONG = 32


def get_index_table(plays_table: Table) -> Table:
    """Return the index table definition for a table of plays. A null `play_load` matches all loads."""
    return Table(
        f"{plays_table.name}_by_song", fields(song_hash="bigint", play_load="string")
    )


def build_load_filter(
    warehouse: Warehouse, plays_table: Table, songs: DataFrame
) -> Column:
    """Update the index, then build a filter for the loads of `plays_table` that may contain any of `songs`."""
    if songs.isEmpty():
        return lit(False)
    _update_index(warehouse, plays_table)
    song_hashes = songs.select(xxhash64(*SONG_KEY).alias("song_hash"))
    entries = warehouse.read(get_index_table(plays_table)).join(
        song_hashes, "song_hash", "left_semi"
    )
    load_ids = {
        row.play_load for row in entries.select("play_load").distinct().collect()
    }
    return lit(True) if None in load_ids else in_load(*load_ids)


def _update_index(warehouse: Warehouse, plays_table: Table) -> None:
    index = get_index_table(plays_table)
    warehouse.create(index)
    if new_writes := warehouse.writes(
        plays_table, after=warehouse.stamped(plays_table, _INDEXED_MARKER)
    ):
        new_plays = warehouse.spark.table(warehouse.name_of(plays_table)).filter(
            in_load(*[write.load_id for write in new_writes])
        )
        entries = new_plays.select(
            xxhash64(*SONG_KEY).alias("song_hash"), col("load_id").alias("play_load")
        )
        warehouse.append(index, entries.distinct(), str(new_writes[-1].time))
        warehouse.stamp(plays_table, _INDEXED_MARKER, new_writes[-1].time)
    if len(warehouse.writes(index)) > _MAX_WRITES_BEFORE_COMPACTION:
        song_window = Window.partitionBy("song_hash")
        use_wildcard = (count("*").over(song_window) > _MAX_LOADS_PER_SONG) | F.max(
            isnull("play_load")
        ).over(song_window)
        compacted = warehouse.read(index).withColumn(
            "play_load", when(~use_wildcard, col("play_load"))
        )
        warehouse.rewrite(index, compacted.distinct())
        warehouse.sweep(index)
