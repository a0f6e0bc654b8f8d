"""Match each play to one song, using duration to disambiguate songs with the same artist and title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    expr,
    rint,
    struct,
    when,
)

from playmart import scratch
from playmart.operators.joins import lookup
from playmart.operators.ordered import running_max, with_preceding
from playmart.operators.ranking import top_per_key
from playmart.plans.star import EVENT_ID, IS_PLAY, SONG_KEY

MAX_LISTED_VERSIONS = 32

_VERSION_STRUCT_SQL = "struct(loaded, duration, song_id, artist_id)"


def match_by_duration(
    events: DataFrame, catalog: DataFrame, max_versions: int = MAX_LISTED_VERSIONS
) -> DataFrame:
    """Return the song closest in duration for each play that has candidates.

    Null differences rank last, and ties go to the earliest loaded record. Each play is compared with a
    bounded candidate list: all versions of its title or, if the title has more than `max_versions`
    distinct durations, the earliest loaded versions plus the nearest on either side of the play's length.
    """
    valid_songs = catalog.dropna(
        subset=["artist_name", "title", "song_id"]
    ).withColumnsRenamed(
        {"artist_name": "artist", "title": "song", "staging_song_id": "loaded"}
    )
    versions = top_per_key(valid_songs, [*SONG_KEY, "duration"], ["loaded"], 1)
    earliest_versions = top_per_key(versions, SONG_KEY, ["loaded"], max_versions + 1)
    version_lists = earliest_versions.groupBy(*SONG_KEY).agg(
        expr(f"collect_list({_VERSION_STRUCT_SQL}) AS versions")
    )
    candidate_counts = valid_songs.groupBy(*SONG_KEY).agg(
        count_distinct("song_id").alias("candidate_songs")
    )
    titles = scratch.materialize(version_lists.join(candidate_counts, list(SONG_KEY)))

    plays = events.filter(IS_PLAY).select(EVENT_ID, *SONG_KEY, "length")
    candidates = lookup(plays, titles, SONG_KEY, spread_by=[EVENT_ID])
    overflow_titles = titles.filter(f"size(versions) > {max_versions}").select(
        *SONG_KEY
    )
    if not overflow_titles.isEmpty():
        play_lengths = lookup(
            plays, overflow_titles, SONG_KEY, "left_semi", spread_by=[EVENT_ID]
        ).drop(EVENT_ID)
        overflow_versions = lookup(
            versions, overflow_titles, SONG_KEY, "left_semi", spread_by=["loaded"]
        )
        nearest_versions = scratch.materialize(
            _find_nearest_versions(play_lengths, overflow_versions)
        )
        candidates = lookup(
            candidates,
            nearest_versions,
            [*SONG_KEY, "length"],
            "left",
            spread_by=[EVENT_ID],
        )
        candidates = candidates.withColumn(
            "versions", expr("concat(versions, coalesce(nearest, array()))")
        )

    best_match_sql = """array_min(transform(versions, v -> struct(
        v.duration - length IS NULL AS unknown, abs(v.duration - length) AS gap, v AS version)))"""
    return candidates.withColumn("best", expr(best_match_sql)).selectExpr(
        EVENT_ID,
        "best.version.song_id",
        "best.version.artist_id",
        "best.gap AS gap_seconds",
        "candidate_songs",
    )


def _find_nearest_versions(play_lengths: DataFrame, versions: DataFrame) -> DataFrame:
    """Find the `nearest` version on either side of each play length, per title.

    Runs an as-of join in each direction: play lengths and version durations are sorted together,
    and each length takes the closest preceding version.
    """
    play_points = play_lengths.selectExpr(*SONG_KEY, "length AS seconds").distinct()
    version_points = versions.selectExpr(
        *SONG_KEY, "duration AS seconds", f"{_VERSION_STRUCT_SQL} AS version"
    )
    points = play_points.unionByName(version_points, allowMissingColumns=True)
    points = scratch.materialize(points.filter("seconds IS NOT NULL"))

    def asof_join(direction: int) -> DataFrame:
        position = col("seconds") * direction
        is_play = col("version").isNull()
        preceding_version = running_max(when(~is_play, struct(position, "version")))
        filled = with_preceding(
            points,
            {"passed": preceding_version},
            keys=SONG_KEY,
            order=[position, is_play],
            slices=[rint(position)],
        )
        return filled.filter(is_play).selectExpr(
            *SONG_KEY, "seconds AS length", "passed.version"
        )

    neighbours = asof_join(1).union(asof_join(-1))
    return neighbours.groupBy(*SONG_KEY, "length").agg(
        collect_list("version").alias("nearest")
    )
