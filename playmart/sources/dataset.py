"""Read the staging tables and an archived delivery from a folder of `<name>.parquet` tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playmart import filesystem
from playmart.schema import STAGING_EVENTS, STAGING_SONGS
from playmart.sources.field_map import read_field_map
from playmart.sources.files import ARCHIVE_DDL, extract_archived_records
from playmart.sources.records import parse_events, parse_songs

REPAIRS_DDL = "repair_id bigint, source string, path string, record_no bigint, corrected_text string"


@dataclass(frozen=True)
class Dataset:
    """Lazily loaded tables in a data folder. Only the tables that are accessed need to exist."""

    spark: SparkSession
    folder: str

    @cached_property
    def events(self) -> DataFrame:
        """The staged activity log."""
        return self._read(STAGING_EVENTS.name, STAGING_EVENTS.ddl)

    @cached_property
    def catalog(self) -> DataFrame:
        """The staged song records."""
        return self._read(STAGING_SONGS.name, STAGING_SONGS.ddl)

    @cached_property
    def log_files(self) -> DataFrame:
        """The archive of raw log files."""
        return self._read("log_files", ARCHIVE_DDL)

    @cached_property
    def song_files(self) -> DataFrame:
        """The archive of raw song files."""
        return self._read("song_files", ARCHIVE_DDL)

    @cached_property
    def repairs(self) -> DataFrame:
        """The repair attempts for source records."""
        return self._read("record_repairs", REPAIRS_DDL)

    @property
    def field_map_location(self) -> str:
        return self._location("log_field_map")

    @cached_property
    def field_map(self) -> list[str]:
        """The JSON key of each event column."""
        return read_field_map(self.spark, self.field_map_location)

    @cached_property
    def log_records(self) -> DataFrame:
        """All parsed log records with their validation results."""
        return parse_events(extract_archived_records(self.log_files), self.field_map)

    @cached_property
    def song_records(self) -> DataFrame:
        """All parsed song records with their validation results."""
        return parse_songs(extract_archived_records(self.song_files))

    def _location(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(
            filesystem.escape_glob(self._location(table_name))
        )
