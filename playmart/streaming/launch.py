"""Registry of streaming jobs by name, with factories that connect them to a warehouse and their input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.config import EtlConfig
from playmart.schema import STAGING_SONGS
from playmart.sources.field_map import read_field_map
from playmart.sources.files import JsonFolder
from playmart.streaming.activity import HourlyActivity, ListeningVisits, TrendingSongs
from playmart.streaming.job import StreamJob, both_feeds
from playmart.streaming.loading import LateEventRouter, LogLoader, StarRefresher
from playmart.streaming.star import SongplayStream, UserStream
from playmart.warehouse import Warehouse


def _folder(
    warehouse: Warehouse, root: str, checkpoint: str, mirror_name: str
) -> JsonFolder:
    """Create a `JsonFolder` whose mirror shares the lifetime of the checkpoint that tracks its files."""
    return JsonFolder(
        warehouse.spark, root, mirror=f"{checkpoint}/mirrors/{mirror_name}"
    )


def _create_star_job(
    warehouse: Warehouse, config: EtlConfig, checkpoint: str, max_files: int | None
) -> tuple[StreamJob, DataFrame]:
    logs = _folder(warehouse, config.log_folder, checkpoint, "logs")
    songs = _folder(warehouse, config.song_folder, checkpoint, "songs")
    job = StarRefresher(
        warehouse, logs, songs, read_field_map(warehouse.spark, config.field_map)
    )
    return job, both_feeds(logs.watch(max_files), songs.watch(max_files))


def _create_log_job(
    warehouse: Warehouse, config: EtlConfig, checkpoint: str, max_files: int | None
) -> tuple[StreamJob, DataFrame]:
    logs = _folder(warehouse, config.log_folder, checkpoint, "logs")
    job = LogLoader(warehouse, logs, read_field_map(warehouse.spark, config.field_map))
    return job, logs.watch(max_files)


def _create_songplay_job(warehouse: Warehouse) -> SongplayStream:
    return SongplayStream(warehouse, warehouse.read(STAGING_SONGS))


# Factories for jobs that watch the configured JSON folders. Each returns a job and its input stream.
FILE_JOBS = {"star": _create_star_job, "logs": _create_log_job}

# Factories for jobs that can `watch` a folder of Parquet events.
EVENT_JOBS = {
    "songplays": _create_songplay_job,
    "users": UserStream,
    "hourly": HourlyActivity,
    "trending": TrendingSongs,
    "visits": ListeningVisits,
    "late": LateEventRouter,
}
