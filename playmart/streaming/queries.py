"""Replay a data folder through each streaming job in batches, restarting before each batch."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart import scratch
from playmart.functions.clock import epoch_millis
from playmart.plans.star import EVENT_ID
from playmart.schema import SONGPLAYS
from playmart.sources.dataset import Dataset
from playmart.sources.file_names import unpack_archive
from playmart.sources.files import JsonFolder
from playmart.streaming.activity import HourlyActivity, ListeningVisits, TrendingSongs
from playmart.streaming.job import EventJob, StreamJob, both_feeds
from playmart.streaming.loading import LateEventRouter, LogLoader, StarRefresher
from playmart.streaming.replay import build_delivery_filters, replay, run_deliveries
from playmart.streaming.star import PlaySongJoinStream, SongplayStream, UserStream
from playmart.warehouse import Warehouse, layout


def stream_load_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each log file exactly once as it arrives in its year/month folder."""
    dataset = Dataset(spark, data_dir)
    with scratch.temporary_folder(spark) as root:
        logs = JsonFolder(spark, root)
        job = LogLoader(Warehouse.in_scratch(spark), logs, dataset.field_map)
        return _replay_files(job, logs.watch(), {logs: dataset.log_files})


def stream_refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all seven tables as log and song files arrive, and return their row counts."""
    dataset = Dataset(spark, data_dir)
    with scratch.temporary_folder(spark) as log_root, scratch.temporary_folder(
        spark
    ) as song_root:
        logs = JsonFolder(spark, log_root)
        songs = JsonFolder(spark, song_root)
        job = StarRefresher(
            _create_scratch_warehouse(dataset.log_files), logs, songs, dataset.field_map
        )
        stream = both_feeds(logs.watch(), songs.watch())
        return _replay_files(
            job, stream, {logs: dataset.log_files, songs: dataset.song_files}
        )


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the fact table from the event stream and the static catalog."""
    dataset = Dataset(spark, data_dir)
    job = SongplayStream(_create_scratch_warehouse(dataset.events), dataset.catalog)
    return _replay_events(job, data_dir).drop(SONGPLAYS.identity)


def stream_plays_await_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the log and song file streams, emitting a fact row once a play's song is available."""
    dataset = Dataset(spark, data_dir)
    job = PlaySongJoinStream(
        Warehouse.in_scratch(spark), dataset.catalog, dataset.field_map
    )
    return replay(
        job,
        [dataset.log_files, dataset.song_files],
        epoch_millis("arrived_at"),
        combine=both_feeds,
    )


def stream_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one row per user from out-of-order events."""
    return _replay_events(
        UserStream(_create_scratch_warehouse(Dataset(spark, data_dir).events)), data_dir
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of requests, plays, errors and listeners per subscription level."""
    return _replay_events(HourlyActivity(Warehouse.in_scratch(spark)), data_dir)


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten songs over a 24-hour window that slides every six hours."""
    return _replay_events(TrendingSongs(Warehouse.in_scratch(spark)), data_dir)


def stream_listening_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events into visits by inactivity gap, merging visits connected by late events."""
    return _replay_events(ListeningVisits(Warehouse.in_scratch(spark)), data_dir)


def stream_late_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return events more than an hour behind the latest event time seen."""
    late_events = _replay_events(LateEventRouter(Warehouse.in_scratch(spark)), data_dir)
    return late_events.select(
        EVENT_ID, "user_id", "page", "ts", "newest_ts", "late_by_ms"
    )


def _create_scratch_warehouse(events: DataFrame) -> Warehouse:
    return Warehouse.in_scratch(
        events.sparkSession, slices=layout.estimate_slice_count(events)
    )


def _replay_events(job: EventJob, data_dir: str) -> DataFrame:
    events = Dataset(job.warehouse.spark, data_dir).events
    return replay(job, [events.select(*job.columns)], col(EVENT_ID))


def _replay_files(
    job: StreamJob, stream: DataFrame, archives: Mapping[JsonFolder, DataFrame]
) -> DataFrame:
    """Run the job, unpacking archived files into the watched folders in arrival order."""

    def unpack_delivery(delivery_filter: Column) -> None:
        for folder, archive in archives.items():
            unpack_archive(archive.filter(delivery_filter), folder.root)

    delivery_filters = build_delivery_filters(
        list(archives.values()), epoch_millis("arrived_at")
    )
    return run_deliveries(
        job,
        stream,
        [
            partial(unpack_delivery, delivery_filter)
            for delivery_filter in delivery_filters
        ],
    )
