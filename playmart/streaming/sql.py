"""DuckDB reference queries over a dataset's tables, giving the expected output of each streaming job.

The tests compare the Spark results with these queries; the library does not run them.
"""

from playmart.plans.sql import (
    BUILD_SONGPLAYS_SQL,
    DISTINCT_EVENTS,
    RESUME_ETL_AFTER_STOP_SQL,
    USERS_LATEST_SQL,
)
from playmart.sources.sql import LOG_RECORDS, SONG_RECORDS

STREAM_LOAD_EVENT_LOGS_SQL = (
    f"WITH {LOG_RECORDS} SELECT * EXCLUDE (arrived_at) FROM log_accepted"
)

STREAM_REFRESH_STAR_SQL = (
    f"SELECT * EXCLUDE (finished_in_attempt) FROM ({RESUME_ETL_AFTER_STOP_SQL})"
)

STREAM_SONGPLAYS_SQL = BUILD_SONGPLAYS_SQL

STREAM_PLAYS_AWAIT_SONGS_SQL = f"""WITH {LOG_RECORDS}, {SONG_RECORDS}
SELECT make_timestamp(ts // 1000 * 1000000) AS start_time, user_id, level, song_id, artist_id,
       session_id, location, user_agent, min(greatest(e.arrived_at, s.arrived_at)) AS ready_at
FROM log_accepted e, (FROM staging_songs UNION ALL BY NAME FROM song_accepted) s
WHERE page = 'NextSong' AND artist = artist_name AND song = title AND ts IS NOT NULL
  AND session_id IS NOT NULL AND strlen(song_id) <= 20 AND strlen(artist_id) <= 20
GROUP BY ALL"""

STREAM_USERS_UPSERT_SQL = f"""
SELECT u.* EXCLUDE (last_ts),
       (SELECT min(ts) FROM staging_events e
        WHERE e.user_id = u.user_id AND page = 'NextSong') AS first_ts,
       last_ts
FROM ({USERS_LATEST_SQL}) u"""

STREAM_HOURLY_ACTIVITY_SQL = f"""WITH {DISTINCT_EVENTS}
SELECT date_trunc('hour', make_timestamp(ts * 1000)) AS hour_start, level, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS errors,
       count(DISTINCT user_id) AS listeners
FROM distinct_events WHERE ts IS NOT NULL GROUP BY ALL"""

STREAM_TRENDING_SONGS_SQL = f"""WITH {DISTINCT_EVENTS},
windowed AS (
    SELECT make_timestamp((ts // 21600000 - unnest([0, 1, 2, 3])) * 21600000000) AS window_start,
           artist, song
    FROM distinct_events
    WHERE page = 'NextSong' AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist, song))::INT AS rank,
       artist, song, count(*) AS plays
FROM windowed GROUP BY window_start, artist, song QUALIFY rank <= 10"""

STREAM_LISTENING_VISITS_SQL = f"""WITH {DISTINCT_EVENTS},
gaps AS (
    SELECT user_id, ts, page, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap
    FROM distinct_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM gaps)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays
FROM numbered GROUP BY user_id, visit"""

STREAM_LATE_EVENT_ROUTING_SQL = """
SELECT *, newest_ts - ts AS late_by_ms
FROM (SELECT staging_event_id, user_id, page, ts,
             max(ts) OVER (ORDER BY staging_event_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ts
      FROM staging_events)
WHERE newest_ts - ts > 3600000"""
