"""Track the staging loads processed into the star tables. A refresh treats all others as new, regardless of id."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame

from playmart.schema import STAGING_TABLES, STAR_TABLES, Table
from playmart.warehouse import Warehouse

_PROCESSED_MARKER = "ABSORBED"


def get_pending_loads(warehouse: Warehouse, table: Table) -> list[str]:
    """Return the ids of a staging table's loads that may not be in the star tables yet."""
    return [
        write.load_id
        for write in warehouse.writes(
            table, after=warehouse.stamped(table, _PROCESSED_MARKER)
        )
    ]


def mark_processed(warehouse: Warehouse, load_id: str | None = None) -> None:
    """Set the staging watermark to now, or to when `load_id` was first written to a star table.

    An interrupted and resumed load only covers data staged before its first table was written. A load
    that is missing from any star table covers nothing.
    """
    watermark = (
        min(warehouse.written_at(table, load_id) for table in STAR_TABLES)
        if load_id
        else time.time_ns()
    )
    for table in STAGING_TABLES:
        warehouse.stamp(table, _PROCESSED_MARKER, watermark)


def rewrite_staging(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Rewrite a staging table and mark it as processed, unless it had pending loads."""
    up_to_date = not get_pending_loads(warehouse, table)
    warehouse.rewrite(table, rows)
    if up_to_date:
        warehouse.stamp(table, _PROCESSED_MARKER, time.time_ns())
