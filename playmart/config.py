"""Configuration of the input and warehouse locations for an ETL run."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class EtlConfig:
    """ETL settings. Paths may be on any file system Spark can access; Spark handles the credentials."""

    log_folder: str
    song_folder: str
    field_map: str
    warehouse: str
    database: str | None = None
    slices: int | None = None

    @classmethod
    def from_file(cls, path: str | Path) -> EtlConfig:
        """Load the configuration from a TOML file whose keys match the field names."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        try:
            return cls(**settings)
        except TypeError as error:
            raise ValueError(f"{path} is not a valid configuration: {error}") from error
