"""Streaming ingestion: incremental file loading and late event routing."""

from __future__ import annotations

from dataclasses import replace
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, raise_error, shiftright, when

from playmart.functions.clock import HOUR_MS
from playmart.operators.joins import union_all
from playmart.operators.ordered import running_max, with_preceding
from playmart.plans import summaries
from playmart.plans.refresh import refresh
from playmart.plans.star import EVENT_ID
from playmart.schema import (
    CORE_TABLES,
    LOAD_ERRORS,
    QUARANTINE_TABLES,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
    fields,
)
from playmart.sources.files import JsonFolder
from playmart.sources.records import parse_events, parse_songs
from playmart.streaming.job import EventJob, StreamJob
from playmart.warehouse import Warehouse, intake
from playmart.warehouse.pruning import in_load

LOGGED_EVENTS = Table(
    "logged_events",
    fields(path="string", record_no="int") + STAGING_EVENTS.value_fields,
)

TIMELY_EVENTS = replace(STAGING_EVENTS, name="timely_events", notes=())
LATE_EVENTS = Table(
    "late_events",
    STAGING_EVENTS.fields + fields(newest_ts="bigint", late_by_ms="bigint"),
)
# High-water marks, one row per batch: the maximum id and timestamp of all events routed so far.
ROUTING_MARKS = Table("routing_marks", fields(last_id="bigint", newest_ts="bigint"))

# Ids are unique, so no window over these slices exceeds 2^26 rows, regardless of the id distribution.
_ID_SLICE_BITS = (13, 38)


class LogLoader(StreamJob):
    """Loads each file of a watched folder exactly once. The input stream is `folder.watch()`."""

    name = "log_loader"
    tables = (LOGGED_EVENTS, LOAD_ERRORS)

    def __init__(self, warehouse: Warehouse, folder: JsonFolder, field_map: list[str]):
        super().__init__(warehouse)
        self.folder = folder
        self.field_map = field_map

    def look_ahead(self) -> None:
        self.folder.update_mirror()

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        events_df = parse_events(self.folder.records_of(batch_df), self.field_map)
        intake.append_validated_rows(
            self.warehouse, {LOGGED_EVENTS: events_df}, load_id
        )

    def result(self) -> DataFrame:
        return self.warehouse.read(LOGGED_EVENTS)


class StarRefresher(StreamJob):
    """Runs the full ETL continuously: stages new log and song files and refreshes the star schema.

    The input stream is the union of the two watched folders, built with `both_feeds`.
    """

    name = "star_refresher"
    tables = (*CORE_TABLES, *QUARANTINE_TABLES)

    def __init__(
        self,
        warehouse: Warehouse,
        logs: JsonFolder,
        songs: JsonFolder,
        field_map: list[str],
    ):
        super().__init__(warehouse)
        self.logs = logs
        self.songs = songs
        self.field_map = field_map

    def look_ahead(self) -> None:
        self.logs.update_mirror()
        self.songs.update_mirror()

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        records_by_table = {
            STAGING_EVENTS: parse_events(
                self.logs.records_of(batch_df.filter("is_log")), self.field_map
            ),
            STAGING_SONGS: parse_songs(
                self.songs.records_of(batch_df.filter("NOT is_log"))
            ),
        }
        refresh(self.warehouse, records_by_table, load_id)

    def result(self) -> DataFrame:
        return summaries.table_counts(
            self.warehouse, CORE_TABLES, "row_count", "distinct_rows"
        )


class LateEventRouter(EventJob):
    """Routes events more than `tolerance_ms` late to `late_events`, and the rest to `timely_events`.

    Events must arrive in id order. Lateness is measured against the maximum timestamp of all smaller ids,
    so unlike a watermark, which advances only between batches, it does not depend on batch boundaries.
    """

    name = "late_event_router"
    tables = (TIMELY_EVENTS, LATE_EVENTS, ROUTING_MARKS)
    caches_batches = False

    def __init__(self, warehouse: Warehouse, tolerance_ms: int = HOUR_MS):
        super().__init__(warehouse)
        self.tolerance_ms = tolerance_ms

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        warehouse = self.warehouse
        previous_load_ids = (
            write.load_id
            for write in warehouse.history(ROUTING_MARKS)
            if write.load_id != load_id
        )
        previous_mark_df = warehouse.read(
            ROUTING_MARKS, in_load(*islice(previous_load_ids, 1))
        )
        if not warehouse.has_load(TIMELY_EVENTS, load_id):
            timely_write = warehouse.draft(TIMELY_EVENTS, load_id)
            late_write = warehouse.draft(LATE_EVENTS, load_id)
            events_df = _with_lateness(
                batch_df, *(previous_mark_df.first() or (None, None))
            )
            timely_write.write_split(
                events_df, late_write, f"late_by_ms > {self.tolerance_ms}"
            )
            warehouse.commit(late_write, timely_write)
        routed_df = union_all(
            warehouse.read(table, in_load(load_id)).select(EVENT_ID, "ts")
            for table in (TIMELY_EVENTS, LATE_EVENTS)
        )
        mark_df = previous_mark_df.union(routed_df).selectExpr(
            "max(last_id) AS last_id", "max(newest_ts) AS newest_ts"
        )
        warehouse.append(ROUTING_MARKS, mark_df, load_id)

    def result(self) -> DataFrame:
        return self.warehouse.read(LATE_EVENTS)


def _with_lateness(
    events_df: DataFrame, last_id: int | None, previous_max_ts: int | None
) -> DataFrame:
    """Add `newest_ts`, the maximum timestamp of all smaller ids, and `late_by_ms`, the event's lag behind it."""
    out_of_order_error = raise_error(
        f"events came out of order: ids up to {last_id} were routed already"
    )
    slices = [shiftright(EVENT_ID, bits) for bits in _ID_SLICE_BITS]
    aggregates = {"newest_ts": running_max("ts")}
    running_max_df = with_preceding(
        events_df, aggregates, keys=[], order=[EVENT_ID], slices=slices
    )
    newest_ts = greatest("newest_ts", lit(previous_max_ts))
    late_by_ms = when(col(EVENT_ID) <= last_id, out_of_order_error).otherwise(
        newest_ts - col("ts")
    )
    return running_max_df.withColumns(
        {"newest_ts": newest_ts, "late_by_ms": late_by_ms}
    )
