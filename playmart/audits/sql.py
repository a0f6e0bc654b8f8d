"""DuckDB reference queries for the audits, written against a data folder's tables.

Tests compare the Spark results with these queries; the library does not run them.
"""

from playmart.plans.sql import STAR, union
from playmart.schema import (
    ARTISTS,
    SONGS,
    STAGING_EVENTS,
    STAGING_TABLES,
    STAR_TABLES,
    USERS,
)
from playmart.sources.sql import LOG_KEYS, LOG_RECORDS, SONG_KEYS, SONG_RECORDS

AUDIT_PRIMARY_KEYS_SQL = f"WITH {STAR}\n" + union(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column, {key}::VARCHAR AS key_value,
       count(*) AS row_count
FROM {table} GROUP BY {key} HAVING count(*) > 1"""
    for table, key in (
        ("users", "user_id"),
        ("songs", "song_id"),
        ("staging_events", "staging_event_id"),
        ("staging_songs", "staging_song_id"),
    )
)

AUDIT_DIMENSION_CONFLICTS_SQL = f"WITH {STAR}\n" + union(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS checked_keys,
       count(*) FILTER (versions > 1) AS conflicting_keys
FROM (SELECT count(DISTINCT [{name}]) AS versions FROM {table.name} GROUP BY {table.columns[0]})"""
    for table in (USERS, SONGS, ARTISTS)
    for name in table.columns[1:]
)

_EVENT_JSON_SQL = (
    f"to_json(struct_pack({', '.join(STAGING_EVENTS.value_columns)}))::VARCHAR"
)

AUDIT_REPEATED_DELIVERIES_SQL = f"""WITH {LOG_RECORDS},
judged AS (
    SELECT path, event, event IN (SELECT {_EVENT_JSON_SQL} FROM staging_events) AS staged,
           rank() OVER (PARTITION BY event ORDER BY arrived_at, path) > 1 AS sent
    FROM (SELECT path, arrived_at, {_EVENT_JSON_SQL} AS event FROM log_accepted)),
files AS (
    SELECT path, arrived_at, IF(body = '', NULL, nullif(first(path) OVER same_body, path)) AS copy_of
    FROM log_files WINDOW same_body AS (PARTITION BY body ORDER BY arrived_at, path))
SELECT path, arrived_at, copy_of, count(event) AS records, count(*) FILTER (staged) AS already_staged,
       count(*) FILTER (NOT staged AND sent) AS delivered_before,
       count(DISTINCT event) FILTER (NOT staged AND NOT sent) AS new_events
FROM files LEFT JOIN judged USING (path) GROUP BY ALL"""

AUDIT_NOT_NULL_SQL = f"WITH {STAR}\n" + union(
    f"""SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS checked_rows,
       count(*) - count({field.name}) AS null_rows, null_rows = 0 AS passed
FROM {table.name}_candidates"""
    for table in STAR_TABLES
    for field in table.fields
    if field.required
)

AUDIT_TEXT_WIDTHS_SQL = f"WITH {STAR}\n" + union(
    f"""SELECT '{table.name}' AS table_name, '{field.name}' AS column_name,
       {field.width} AS declared_bytes, max(strlen({field.name}))::INT AS max_bytes,
       count(*) FILTER (strlen({field.name}) > {field.width}) AS too_wide_rows
FROM {table.name}_candidates"""
    for table in STAR_TABLES
    for field in table.fields
    if field.width
)

LOAD_ERROR_REPORT_SQL = f"WITH {LOG_RECORDS}, {SONG_RECORDS}\n" + union(
    f"""SELECT '{source}' AS source, path, record_no, fault[1] AS reason, fault[2] AS column_name,
       raw_text
FROM {source}_records WHERE fault IS NOT NULL"""
    for source in ("log", "song")
)

AUDIT_JSON_KEYS_SQL = f"WITH {LOG_RECORDS}, {SONG_RECORDS}\n" + union(
    f"""SELECT '{source}' AS source, entry.key AS json_key,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(entry.type)
            ELSE 'number' END AS json_type,
       count(*) AS records, count(DISTINCT piece.path) AS files,
       bool_or(list_contains({keys}, entry.key)) AS mapped
FROM {source}_pieces piece, json_each(piece.object) entry GROUP BY 2, 3"""
    for source, keys in (("log", LOG_KEYS), ("song", SONG_KEYS))
)

AUDIT_LOG_LATENESS_SQL = f"""WITH {LOG_RECORDS},
delays AS (SELECT path, record_no, epoch_us(arrived_at) // 1000 - ts AS delay FROM log_accepted)
SELECT arrived_at::DATE AS arrival_date, count(DISTINCT path) AS files, count(record_no) AS records,
       count(record_no) - count(delay) AS no_ts,
       count(*) FILTER (delay <= 86400000) AS within_day,
       count(*) FILTER (delay BETWEEN 86400001 AND 604800000) AS within_week,
       count(*) FILTER (delay > 604800000) AS later, max(delay) AS max_delay_ms
FROM log_files LEFT JOIN delays USING (path) GROUP BY ALL"""

AUDIT_STAR_JOINS_SQL = f"WITH {STAR}\n" + union(
    f"""SELECT '{table}' AS dimension, count(*) - count({key}) AS null_key,
       count({key}) FILTER (n = 0) AS no_match, count(*) FILTER (n = 1) AS one_match,
       count(*) FILTER (n > 1) AS many_matches, coalesce(sum(n), 0)::BIGINT AS joined_rows
FROM (SELECT {key}, (SELECT count(*) FROM "{table}" d WHERE d.{key} = f.{key}) AS n
      FROM songplays f)"""
    for table, key in (
        ("users", "user_id"),
        ("songs", "song_id"),
        ("artists", "artist_id"),
        ("time", "start_time"),
    )
)

RECONCILE_DAILY_PLAYS_SQL = f"""WITH {STAR},
logged AS (
    SELECT * EXCLUDE (staging_event_id), count(*) AS copies
    FROM staging_events WHERE page = 'NextSong' GROUP BY ALL),
matched AS (
    SELECT make_timestamp(ts * 1000)::DATE AS play_date, copies,
           (SELECT count(DISTINCT song_id) FROM staging_songs
            WHERE artist_name = artist AND title = song) AS n
    FROM logged)
SELECT play_date, sum(copies)::BIGINT AS staged_rows, count(*) AS plays,
       count(*) FILTER (n = 0) AS unmatched, count(*) FILTER (n = 1) AS matched_once,
       count(*) FILTER (n > 1) AS matched_many,
       (SELECT count(*) FROM songplays WHERE start_time::DATE = play_date) AS facts
FROM matched GROUP BY play_date"""

AUDIT_SESSION_GAPS_SQL = """
WITH items AS (
    SELECT user_id, session_id, iteminsession AS item, count(DISTINCT ts) AS times,
           item::BIGINT - lag(item) OVER (PARTITION BY user_id, session_id ORDER BY item) - 1 AS gap
    FROM staging_events
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND iteminsession IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT user_id, session_id, min(item) AS first_item, max(item) AS last_item,
       max(item)::BIGINT - min(item) + 1 - count(*) AS missing_items,
       coalesce(max(gap), 0) AS longest_gap, count(*) FILTER (times > 1) AS refired_items
FROM items GROUP BY 1, 2 HAVING missing_items > 0 OR refired_items > 0"""

PROFILE_STAGING_COLUMNS_SQL = union(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
       count(*) - count({name}) AS null_rows, count(*) FILTER ({name}::VARCHAR = '') AS empty_rows,
       count(DISTINCT {name}) AS distinct_values,
       (SELECT coalesce(max(n), 0)
        FROM (SELECT count({name}) AS n FROM {table.name} GROUP BY {name})) AS top_value_rows
FROM {table.name}"""
    for table in STAGING_TABLES
    for name in table.value_columns
)
