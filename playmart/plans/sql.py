"""DuckDB reference queries for the batch jobs' expected output, over a data folder's tables.

Tests compare the Spark results against these queries; the library does not run them. Surrogate keys
and file counts are nondeterministic and are omitted.
"""

from __future__ import annotations

from playmart.schema import CORE_TABLES, STAR_TABLES
from playmart.sources.sql import LOG_RECORDS, LOG_REPAIRS, SONG_RECORDS, SONG_REPAIRS

_VALID_IDS = "strlen(song_id) <= 20 AND strlen(artist_id) <= 20"


def union(statements) -> str:
    """Combine statements with UNION ALL, matching columns by position."""
    return "\nUNION ALL\n".join(statements)


def _star_ctes(events: str, catalog: str, prefix: str = "") -> str:
    """Build a CTE for each star table, plus a `<table>_candidates` CTE with its rows before validation."""
    return f"""
{prefix}songplays_candidates AS (
    SELECT DISTINCT make_timestamp(e.ts // 1000 * 1000000) AS start_time, e.user_id, e.level,
           s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
    FROM {events} e, {catalog} s
    WHERE e.page = 'NextSong' AND e.artist = s.artist_name AND e.song = s.title),
{prefix}users_candidates AS (
    SELECT DISTINCT user_id, first_name, last_name, gender, level
    FROM {events} WHERE page = 'NextSong'),
{prefix}songs_candidates AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM {catalog}),
{prefix}artists_candidates AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM {catalog}),
{prefix}time_candidates AS (
    SELECT t AS start_time, hour(t)::INT AS hour, day(t)::INT AS day, week(t)::INT AS week,
           month(t)::VARCHAR AS month, year(t)::INT AS year, dayofweek(t)::VARCHAR AS weekday
    FROM (SELECT DISTINCT make_timestamp(ts // 1000 * 1000000) AS t FROM {events})),
{prefix}songplays AS (
    FROM {prefix}songplays_candidates
    WHERE start_time IS NOT NULL AND session_id IS NOT NULL AND {_VALID_IDS}),
{prefix}users AS (FROM {prefix}users_candidates WHERE user_id IS NOT NULL),
{prefix}songs AS (FROM {prefix}songs_candidates WHERE {_VALID_IDS}),
{prefix}artists AS (FROM {prefix}artists_candidates WHERE strlen(artist_id) <= 20),
"{prefix}time" AS (FROM {prefix}time_candidates WHERE start_time IS NOT NULL)"""


def _count(relation: str) -> str:
    return f'(SELECT count(*) FROM "{relation}")'


def _count_distinct(relation: str) -> str:
    return f'(SELECT count(*) FROM (SELECT DISTINCT * FROM "{relation}"))'


STAR = _star_ctes("staging_events", "staging_songs")

DISTINCT_EVENTS = """
distinct_events AS (
    SELECT * EXCLUDE (staging_event_id), min(staging_event_id) AS staging_event_id
    FROM staging_events GROUP BY ALL)"""

_DELIVERY_CTES = f"""{LOG_RECORDS}, {SONG_RECORDS},
new_staging_events_candidates AS (FROM log_records),
new_staging_songs_candidates AS (FROM song_records),
new_staging_events AS (SELECT * EXCLUDE (path, arrived_at, record_no) FROM log_accepted),
new_staging_songs AS (SELECT * EXCLUDE (path, arrived_at, record_no) FROM song_accepted)"""

_SINGLE_RUN_CTES = f"""{_DELIVERY_CTES}, {_star_ctes("new_staging_events", "new_staging_songs", "new_")},
one_run (step_no, table_name, has_id, row_count, distinct_rows, candidates) AS (VALUES %s)""" % ", ".join(
    f"({step_no}, '{t.name}', {bool(t.identity)}, {_count(f'new_{t.name}')}, "
    f"{_count_distinct(f'new_{t.name}')}, {_count(f'new_{t.name}_candidates')})"
    for step_no, t in enumerate(CORE_TABLES, 1)
)

RUN_ETL_SQL = f"""WITH {_SINGLE_RUN_CTES}
SELECT step_no, table_name, row_count, candidates - row_count AS rejected_rows FROM one_run"""

RERUN_ETL_APPENDS_SQL = f"""WITH {_SINGLE_RUN_CTES}
SELECT run_no, table_name, run_no * r.row_count AS row_count, distinct_rows,
       CASE WHEN has_id THEN run_no * r.row_count END AS distinct_ids,
       CASE WHEN has_id THEN nullif(run_no * r.row_count, 0) - 1 END AS max_id
FROM (SELECT *, unnest([1, 2]) AS run_no FROM one_run) r"""

RESUME_ETL_AFTER_STOP_SQL = f"""WITH {_SINGLE_RUN_CTES}
SELECT step_no, table_name, IF(step_no < 4, 1, 2) AS finished_in_attempt, row_count, distinct_rows
FROM one_run"""

LOAD_EVENT_LOGS_SQL = f"WITH {_DELIVERY_CTES} FROM new_staging_events"

LOAD_SONG_FILES_SQL = f"WITH {_DELIVERY_CTES} FROM new_staging_songs"

LOAD_STAGING_TABLES_SQL = f"WITH {_DELIVERY_CTES}\n" + union(
    f"""SELECT '{table}' AS table_name, {_count(f"{source}_files")} AS files, count(*) AS rows_before,
       {_count(f"{source}_accepted")} AS rows_loaded,
       (SELECT count(fault) FROM {source}_records) AS rows_rejected,
       count(*) + {_count(f"{source}_accepted")} AS rows_after,
       count(*) + {_count(f"{source}_accepted")} AS distinct_ids,
       coalesce(max({key}) + {_count(f"{source}_accepted")},
                nullif({_count(f"{source}_accepted")}, 0) - 1) AS max_id
FROM {table}"""
    for table, key, source in (
        ("staging_events", "staging_event_id", "log"),
        ("staging_songs", "staging_song_id", "song"),
    )
)

BUILD_SONGPLAYS_SQL = f"WITH {STAR} FROM songplays"
BUILD_USERS_SQL = f"WITH {STAR} FROM users"
BUILD_SONGS_SQL = f"WITH {STAR} FROM songs"
BUILD_ARTISTS_SQL = f"WITH {STAR} FROM artists"
BUILD_TIME_SQL = f'WITH {STAR} FROM "time"'

BUILD_STAR_SCHEMA_SQL = f"WITH {STAR}\n" + union(
    f"""SELECT {step_no} AS step_no, '{t.name}' AS table_name, count(*) AS row_count,
       count({"*" if t.identity else f"DISTINCT {t.columns[0]}"}) AS distinct_keys,
       {_count(f"{t.name}_candidates")} - count(*) AS rejected_rows
FROM "{t.name}" """ for step_no, t in enumerate(STAR_TABLES, 1)
)

BUILD_STAR_STRICT_SQL = f"""
SELECT step_no, table_name, row_count + rejected_rows AS candidate_rows,
       rejected_rows AS violating_rows,
       CASE WHEN step_no = failing THEN 'failed' WHEN step_no > failing THEN 'skipped'
            ELSE 'committed' END AS status,
       IF(status = 'committed', row_count, 0) AS stored_rows
FROM (SELECT *, min(step_no) FILTER (rejected_rows > 0) OVER () AS failing
      FROM ({BUILD_STAR_SCHEMA_SQL}))"""

REFRESH_STAR_INCREMENTAL_SQL = f"""WITH {_DELIVERY_CTES}, {STAR},
every_event AS (FROM staging_events UNION ALL BY NAME FROM new_staging_events),
every_song AS (FROM staging_songs UNION ALL BY NAME FROM new_staging_songs),
{_star_ctes("every_event", "every_song", "full_")}
""" + union(
    f"""SELECT '{t.name}' AS table_name, {_count(t.name)} AS rows_before,
       count(*) - {_count(t.name)} AS rows_added, 0::BIGINT AS rows_added_again,
       count(*) AS rows_after
FROM full_{t.name}""" for t in STAR_TABLES
)

BACKFILL_LATE_SONGS_SQL = f"""
WITH {SONG_RECORDS}, {STAR}, {_star_ctes("staging_events", "song_accepted", "late_")}
FROM late_songplays EXCEPT FROM songplays"""

REPLACE_SONGPLAY_MONTHS_SQL = f"""
WITH {LOG_RECORDS}, {STAR}, {_star_ctes("log_accepted", "staging_songs", "new_")},
merged AS (
    SELECT * EXCLUDE (is_new), bool_or(is_new) AS delivered, bool_or(NOT is_new) AS was_stored
    FROM (SELECT *, false AS is_new FROM songplays UNION ALL SELECT *, true FROM new_songplays)
    GROUP BY ALL)
SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, bool_or(delivered) AS replaced,
       count(*) FILTER (was_stored) AS rows_before, count(*) AS rows_after
FROM merged GROUP BY ALL"""

USERS_LATEST_SQL = """
SELECT user_id, first_name, last_name, gender, level, ts AS last_ts
FROM staging_events WHERE page = 'NextSong' AND user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY ts DESC NULLS LAST, staging_event_id DESC) = 1"""

UPSERT_USERS_SQL = f"""WITH {LOG_RECORDS}, old AS ({USERS_LATEST_SQL}),
delivered AS (
    SELECT user_id, first_name, last_name, gender, level, ts AS last_ts
    FROM log_accepted WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, path DESC, record_no DESC) = 1),
changed AS (
    SELECT d.*, IF(o.user_id IS NULL, 'inserted', 'updated') AS action
    FROM delivered d LEFT JOIN old o ON d.user_id = o.user_id
    WHERE o.last_ts IS NULL OR d.last_ts > o.last_ts)
FROM changed UNION ALL SELECT *, 'kept' FROM old ANTI JOIN changed USING (user_id)"""

UPSERT_SONGS_SQL = f"""WITH {SONG_RECORDS},
old AS (
    SELECT song_id, title, artist_id, year, duration FROM staging_songs WHERE {_VALID_IDS}
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY staging_song_id DESC) = 1),
delivered AS (
    SELECT song_id, title, artist_id, year, duration FROM song_accepted WHERE {_VALID_IDS}
    QUALIFY row_number() OVER (
        PARTITION BY song_id ORDER BY arrived_at DESC, path DESC, record_no DESC) = 1),
changed AS (FROM delivered EXCEPT FROM old)
SELECT *, IF(song_id IN (SELECT song_id FROM old), 'updated', 'inserted') AS action FROM changed
UNION ALL SELECT *, 'kept' FROM old ANTI JOIN changed USING (song_id)"""

USER_LEVEL_HISTORY_SQL = """
WITH readings AS (
    FROM staging_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY staging_event_id DESC) = 1),
changes AS (
    FROM readings QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts))
SELECT user_id, (row_number() OVER w)::INT AS version, level, ts AS valid_from,
       lead(ts) OVER w AS valid_to, lead(ts) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY ts)"""

ARTISTS_LATEST_SQL = """
SELECT artist_id,
       arg_max(nullif(artist_name, ''), staging_song_id) AS name,
       arg_max(nullif(artist_location, ''), staging_song_id) AS location,
       arg_max(artist_latitude, staging_song_id) FILTER (artist_longitude IS NOT NULL) AS latitude,
       arg_max(artist_longitude, staging_song_id) FILTER (artist_latitude IS NOT NULL) AS longitude,
       count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) AS variants
FROM staging_songs WHERE strlen(artist_id) <= 20 GROUP BY artist_id"""

DENORMALIZE_SONGPLAYS_SQL = f"""WITH {STAR},
newest AS (
    FROM staging_songs
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY staging_song_id DESC) = 1)
SELECT f.*, u.gender, a.name AS artist_name, s.title, s.year AS release_year, s.duration,
       hour(start_time)::INT AS hour, dayofweek(start_time)::VARCHAR AS weekday
FROM songplays f
LEFT JOIN ({USERS_LATEST_SQL}) u ON u.user_id = f.user_id
LEFT JOIN ({ARTISTS_LATEST_SQL}) a ON a.artist_id = f.artist_id
LEFT JOIN newest s ON s.song_id = f.song_id"""

LAYOUT_BY_ARTIST_SQL = f"""WITH {STAR}
SELECT artist_id, artist_rows, count(start_time) AS plays,
       min(start_time) AS first_play, max(start_time) AS last_play
FROM (SELECT artist_id, count(*) AS artist_rows FROM artists GROUP BY ALL)
LEFT JOIN songplays USING (artist_id) GROUP BY ALL"""

LAYOUT_SORTED_TABLES_SQL = f"WITH {STAR}\n" + union(
    f"""SELECT '{table}' AS table_name, '{key}' AS sort_column, count(*) AS row_count,
       count(*) - count({key}) AS null_keys, min({key})::VARCHAR AS min_value,
       max({key})::VARCHAR AS max_value, 0::BIGINT AS rows_out_of_order
FROM "{table}" """
    for table, key in (
        ("songplays", "start_time"),
        ("time", "start_time"),
        ("songs", "year"),
        ("artists", "artist_id"),
    )
)

COMPACT_STAR_TABLES_SQL = f"""
SELECT table_name, r.rows_after AS rows_before, r.rows_after, 0::BIGINT AS changed_rows,
       0::BIGINT AS split_artists, 0::BIGINT AS rows_out_of_order, 0::BIGINT AS overlapping_files
FROM ({REFRESH_STAR_INCREMENTAL_SQL}) r"""


def _core_table_ctes(prefix: str, delivery_filter: str) -> str:
    """Build CTEs for the seven core tables from staged rows and delivered rows matching `delivery_filter`."""
    return f"""
{prefix}staging_events AS (FROM staging_events UNION ALL BY NAME FROM log_accepted WHERE {delivery_filter}),
{prefix}staging_songs AS (FROM staging_songs UNION ALL BY NAME FROM song_accepted WHERE {delivery_filter}),
{_star_ctes(f"{prefix}staging_events", f"{prefix}staging_songs", prefix)}"""


WITHDRAW_DELIVERY_SQL = f"""WITH {LOG_RECORDS}, {SONG_RECORDS},
first_day AS (SELECT min(arrived_at)::DATE FROM (FROM log_files UNION ALL FROM song_files)),
{_core_table_ctes("old_", "true")}, {_core_table_ctes("new_", "arrived_at::DATE > (FROM first_day)")}
""" + union(
    f"""SELECT '{t.name}' AS table_name, {_count(f"old_{t.name}")} AS rows_before,
       {_count(f"old_{t.name}")} - count(*) AS rows_removed, 0::BIGINT AS rows_removed_again,
       count(*) AS rows_after
FROM new_{t.name}""" for t in CORE_TABLES
)

ERASE_INACTIVE_LISTENERS_SQL = f"""WITH {STAR}
SELECT user_id, max(ts) AS last_ts, count(*) AS event_rows,
       (SELECT count(*) FROM songplays f WHERE f.user_id = e.user_id) AS fact_rows,
       (SELECT count(*) FROM users u WHERE u.user_id = e.user_id) AS user_rows, 0::BIGINT AS rows_left
FROM staging_events e WHERE user_id IS NOT NULL
GROUP BY user_id HAVING (SELECT max(ts) FROM staging_events) - max(ts) > 56 * 86400000::BIGINT"""

RELOAD_REPAIRED_RECORDS_SQL = f"""WITH {LOG_RECORDS}, {SONG_RECORDS}, {LOG_REPAIRS}, {SONG_REPAIRS}
""" + union(
    f"""(SELECT '{source}' AS source, e.path, e.record_no,
       IF(r.repair_id IS NOT NULL AND r.fault IS NULL, 'closed', 'open') AS status, r.repair_id,
       IF(r.repair_id IS NULL, e.fault, r.fault)[1] AS reason,
       IF(r.repair_id IS NULL, e.fault, r.fault)[2] AS column_name,
       (r.repair_id IS NOT NULL AND r.fault IS NULL)::BIGINT AS staged_rows,
       IF(r.fault IS NULL, {artist}, NULL) AS artist, IF(r.fault IS NULL, {title}, NULL) AS title,
       IF(r.fault IS NULL, {ts}, NULL)::BIGINT AS ts
FROM {source}_records e LEFT JOIN {source}_repairs r ON e.path = r.path AND e.record_no = r.record_no
WHERE e.fault IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY e.path, e.record_no ORDER BY r.fault IS NOT NULL, IF(r.fault IS NULL, 1, -1) * r.repair_id) = 1)"""
    for source, artist, title, ts in (
        ("log", "r.artist", "r.song", "r.ts"),
        ("song", "r.artist_name", "r.title", "NULL"),
    )
)
