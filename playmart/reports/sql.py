"""DuckDB reference queries for the reports, written against the tables in a data folder.

Tests compare the Spark results with these queries; the library does not run them. The `EXACT_`
queries provide ground truth for the approximate reports.
"""

from playmart.plans.sql import (
    DISTINCT_EVENTS,
    STAR,
    USER_LEVEL_HISTORY_SQL,
    USERS_LATEST_SQL,
)

TOP_SONGS_SQL = f"""WITH {STAR}
SELECT (row_number() OVER (ORDER BY count(*) DESC, song_id))::INT AS rank, song_id,
       (SELECT min(title) FROM songs s WHERE s.song_id = f.song_id) AS title,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM songplays f GROUP BY song_id QUALIFY rank <= 100"""

TOP_ARTIST_BY_LOCATION_SQL = f"""WITH {STAR}
SELECT location, artist_id,
       (SELECT min(artist_name) FROM staging_songs s WHERE s.artist_id = f.artist_id) AS name,
       count(*) AS plays, (sum(count(*)) OVER (PARTITION BY location))::BIGINT AS location_plays
FROM songplays f WHERE location IS NOT NULL GROUP BY location, artist_id
QUALIFY row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, artist_id) = 1"""

WEEKLY_SONG_CHART_SQL = f"""WITH {STAR},
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id))::INT AS rank
    FROM (SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS plays
          FROM songplays GROUP BY ALL))
SELECT r.week_start, r.rank, r.song_id, r.plays, p.rank AS previous_rank,
       (count(*) OVER (PARTITION BY r.song_id ORDER BY r.week_start))::INT AS weeks_on_chart
FROM ranked r LEFT JOIN ranked p ON p.song_id = r.song_id AND p.week_start = r.week_start - 7
WHERE r.rank <= 20"""

ARTIST_MONTHLY_LISTENING_SQL = f"""WITH {STAR},
dated AS (
    SELECT *, date_trunc('month', start_time)::DATE AS month_start,
           min(start_time) OVER (PARTITION BY artist_id, user_id) AS first_heard
    FROM songplays),
monthly AS (
    SELECT artist_id, month_start, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
           count(DISTINCT song_id) AS songs, count(DISTINCT user_id) AS listeners,
           count(DISTINCT user_id) FILTER (first_heard >= month_start) AS new_listeners
    FROM dated GROUP BY ALL)
SELECT m.*, m.plays / sum(m.plays) OVER (PARTITION BY m.month_start) AS play_share,
       m.plays - coalesce(p.plays, 0) AS play_change
FROM monthly m
LEFT JOIN monthly p ON p.artist_id = m.artist_id AND p.month_start + INTERVAL 1 MONTH = m.month_start"""

PLAYS_BY_LEVEL_SQL = f"""WITH {STAR}
SELECT level, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT (user_id, session_id)) FILTER (user_id IS NOT NULL) AS sessions,
       count(*) / sum(count(*)) OVER () AS play_share
FROM songplays GROUP BY level"""

PLAYS_BY_HOUR_WEEKDAY_SQL = f"""WITH {STAR}
SELECT weekday, hour, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT user_id) AS listeners
FROM songplays JOIN "time" USING (start_time) GROUP BY ALL"""

PLAYS_BY_DEVICE_SQL = rf"""WITH {STAR}
SELECT nullif(trim(parts[1], ' '), '') AS device,
       nullif(trim(regexp_extract(parts[2], '^[^0-9]*'), ' '), '') AS system,
       count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT user_id) AS listeners
FROM (SELECT *, string_split(regexp_extract(user_agent, '\(([^)]*)', 1), ';') AS parts FROM songplays)
GROUP BY ALL"""

SUBSCRIPTION_CHANGES_SQL = f"""
WITH periods AS (
    SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY version) AS level_before
    FROM ({USER_LEVEL_HISTORY_SQL})),
weeks AS (
    SELECT date_trunc('week', make_timestamp(valid_from * 1000))::DATE AS week_start,
           count(*) FILTER (level_before IS NULL) AS new_payers,
           count(*) FILTER (level_before <> 'paid') AS upgrades,
           count(*) FILTER (level_before = 'paid') AS downgrades
    FROM periods WHERE 'paid' IN (level, level_before) GROUP BY ALL)
SELECT * EXCLUDE (week_end),
       (SELECT count(*) FROM periods
        WHERE level = 'paid' AND valid_from < week_end AND (is_current OR valid_to >= week_end)) AS payers
FROM (SELECT *, epoch_ms((week_start + 7)::TIMESTAMP) AS week_end FROM weeks)"""

ARTIST_PAYOUTS_SQL = f"""WITH {STAR},
heard AS (
    SELECT date_trunc('month', start_time)::DATE AS month_start, user_id, artist_id, count(*) AS plays
    FROM songplays WHERE level = 'paid' AND user_id IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT *, plays * 1000000 // sum(plays) OVER (PARTITION BY month_start, user_id) AS micros,
           count(DISTINCT user_id) OVER (PARTITION BY month_start) AS payers,
           sum(plays) OVER (PARTITION BY month_start) AS month_plays
    FROM heard)
SELECT month_start, artist_id, sum(plays)::BIGINT AS paid_plays, count(*) AS paying_listeners,
       sum(micros)::BIGINT AS per_listener_micros,
       (sum(plays) * payers * 1000000 // month_plays)::BIGINT AS pooled_micros
FROM shares GROUP BY month_start, artist_id, payers, month_plays"""

PEAK_CONCURRENT_PLAYS_SQL = """
WITH plays AS (
    SELECT begins, least(begins + seconds, lead(begins) OVER session) AS ends
    FROM (SELECT user_id, session_id, ts // 1000 AS begins,
                 ceil(least(max(length), 1e12))::BIGINT AS seconds
          FROM staging_events
          WHERE page = 'NextSong' AND session_id IS NOT NULL AND ts IS NOT NULL AND length > 0
          GROUP BY ALL)
    WINDOW session AS (PARTITION BY user_id, session_id ORDER BY begins)),
running AS (
    SELECT moment, begun, count(*) AS running
    FROM (SELECT begins AS moment, count(*) AS begun FROM plays GROUP BY ALL)
    JOIN plays ON begins <= moment AND moment < ends GROUP BY ALL)
SELECT make_timestamp(moment // 3600 * 3600000000) AS hour_start, sum(begun)::BIGINT AS plays,
       max(running) AS peak_plays
FROM running GROUP BY ALL"""

AUDIENCE_CUBE_SQL = f"""WITH {STAR},
decades AS (
    SELECT song_id, max(year) // 10 * 10 AS decade FROM staging_songs WHERE year > 0 GROUP BY ALL)
SELECT grouping(f.level, gender, decade)::INT AS rolled_up, f.level, gender, decade,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM songplays f LEFT JOIN ({USERS_LATEST_SQL}) USING (user_id) LEFT JOIN decades USING (song_id)
GROUP BY CUBE (f.level, gender, decade) HAVING count(*) > 0"""

LISTENER_PROFILES_SQL = f"""WITH {STAR}
SELECT user_id, count(*) AS plays, count(DISTINCT song_id) AS songs,
       count(DISTINCT artist_id) AS artists, count(DISTINCT session_id) AS sessions,
       count(DISTINCT start_time::DATE) AS active_days,
       min(start_time) AS first_play, max(start_time) AS last_play,
       count(*) FILTER (level = 'paid') / count(*) AS paid_share,
       first(artist_id ORDER BY artist_plays DESC, artist_id) AS top_artist_id
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, artist_id) AS artist_plays FROM songplays)
WHERE user_id IS NOT NULL GROUP BY user_id"""

_PLAY_DAYS_CTE = """
play_days AS (
    SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, make_timestamp(ts * 1000)::DATE AS day FROM staging_events
          WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL))"""

ACTIVE_LISTENERS_SQL = f"""WITH {_PLAY_DAYS_CTE}
SELECT activity_date, count(*) FILTER (day = activity_date) AS active_1d,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d,
       count(*) FILTER (first_day = activity_date) AS new_listeners,
       active_1d / active_28d AS stickiness
FROM (SELECT DISTINCT day AS activity_date FROM play_days)
JOIN play_days ON day BETWEEN activity_date - 27 AND activity_date GROUP BY activity_date"""

RETENTION_COHORTS_SQL = f"""WITH {_PLAY_DAYS_CTE},
members AS (SELECT *, date_trunc('week', first_day)::DATE AS cohort_week FROM play_days),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM members GROUP BY ALL)
SELECT cohort_week, ((day - cohort_week) // 7)::INT AS week_offset, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM members JOIN cohorts USING (cohort_week) GROUP BY 1, 2, 3"""

UPGRADE_FUNNEL_SQL = """
WITH RECURSIVE steps (step_no, step, on_page, on_level) AS (
    VALUES (1, 'free_play', 'NextSong', 'free'), (2, 'upgrade_page', 'Upgrade', NULL),
           (3, 'upgrade_submitted', 'Submit Upgrade', NULL), (4, 'paid_play', 'NextSong', 'paid')),
hits AS (
    SELECT step_no, user_id, ts
    FROM staging_events JOIN steps ON page = on_page AND (on_level IS NULL OR level = on_level)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL),
reached AS (
    SELECT step_no, user_id, min(ts) AS ts, NULL::BIGINT AS waited
    FROM hits WHERE step_no = 1 GROUP BY 1, 2
    UNION ALL
    SELECT h.step_no, h.user_id, min(h.ts), min(h.ts - r.ts)
    FROM reached r JOIN hits h ON h.user_id = r.user_id AND h.step_no = r.step_no + 1 AND h.ts > r.ts
    GROUP BY 1, 2)
SELECT step_no, step, count(user_id) AS users,
       count(user_id) / nullif(lag(count(user_id)) OVER (ORDER BY step_no), 0) AS conversion,
       sum(waited) / count(waited) / 1000 AS mean_seconds
FROM steps LEFT JOIN reached USING (step_no) GROUP BY 1, 2"""

_IN_TIMED_SESSION = "user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL"

SESSION_SUMMARIES_SQL = f"""WITH {DISTINCT_EVENTS}
SELECT user_id, session_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS errors,
       first(page ORDER BY ts, staging_event_id) AS entry_page,
       last(page ORDER BY ts, staging_event_id) AS exit_page,
       last(level ORDER BY ts, staging_event_id) AS exit_level
FROM distinct_events WHERE {_IN_TIMED_SESSION} GROUP BY ALL"""

SONG_SKIP_RATES_SQL = f"""WITH {DISTINCT_EVENTS},
timed AS (
    SELECT *, lead(ts) OVER (
        PARTITION BY user_id, session_id ORDER BY ts, staging_event_id) - ts AS heard_ms
    FROM distinct_events WHERE page = 'NextSong' AND {_IN_TIMED_SESSION})
SELECT artist, song, count(*) AS judged_plays, count(*) FILTER (heard_ms < length * 500) AS skips,
       skips / judged_plays AS skip_rate
FROM timed WHERE heard_ms IS NOT NULL AND length > 0 AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY 1, 2"""

NEXT_SONG_TRANSITIONS_SQL = f"""WITH {STAR},
steps AS (
    SELECT min(song_id) AS song_id,
           lead(min(song_id)) OVER (PARTITION BY user_id, session_id ORDER BY start_time) AS next_song_id
    FROM songplays WHERE user_id IS NOT NULL GROUP BY user_id, session_id, start_time)
SELECT song_id,
       (row_number() OVER (PARTITION BY song_id ORDER BY count(*) DESC, next_song_id))::INT AS rank,
       next_song_id, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY song_id) AS probability
FROM steps WHERE song_id <> next_song_id GROUP BY song_id, next_song_id QUALIFY rank <= 5"""

SONGS_PLAYED_TOGETHER_SQL = f"""WITH {STAR},
held AS (
    SELECT user_id, session_id, song_id, count(*) OVER (PARTITION BY song_id) AS n
    FROM songplays WHERE user_id IS NOT NULL GROUP BY 1, 2, 3),
pairs AS (
    SELECT a.song_id, b.song_id AS other_song_id, count(*) AS shared_sessions,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM held a JOIN held b USING (user_id, session_id)
    WHERE a.song_id <> b.song_id GROUP BY a.song_id, b.song_id, a.n, b.n HAVING count(*) >= 2)
SELECT song_id,
       (row_number() OVER (PARTITION BY song_id ORDER BY similarity DESC, other_song_id))::INT AS rank,
       other_song_id, shared_sessions, similarity
FROM pairs QUALIFY rank <= 10"""

FREQUENT_ARTIST_SETS_SQL = f"""WITH {STAR},
held AS (
    SELECT user_id, session_id, artist_id, (count(*) OVER (PARTITION BY artist_id))::DOUBLE AS n,
           (count(DISTINCT (user_id, session_id)) OVER ())::DOUBLE AS total
    FROM songplays WHERE user_id IS NOT NULL GROUP BY 1, 2, 3),
pairs AS (
    SELECT user_id, session_id, a.artist_id AS artist_1, b.artist_id AS artist_2,
           NULL::VARCHAR AS artist_3, a.total, a.n * b.n AS singles, a.total AS scale
    FROM held a JOIN held b USING (user_id, session_id) WHERE a.artist_id < b.artist_id),
triples AS (
    SELECT user_id, session_id, artist_1, artist_2, artist_id, p.total, singles * n, scale * p.total
    FROM pairs p JOIN held USING (user_id, session_id) WHERE artist_2 < artist_id)
SELECT artist_1, artist_2, artist_3, count(*) AS sessions, count(*) / total AS support,
       count(*) * scale / singles AS lift
FROM (FROM pairs UNION ALL FROM triples)
GROUP BY 1, 2, 3, total, singles, scale HAVING count(*) >= 5 AND count(*) * 2000 >= total"""

EXACT_ARTIST_LISTENERS_SQL = f"""WITH {STAR}
SELECT artist_id, period, count(DISTINCT user_id) AS listeners
FROM (SELECT *, unnest([strftime(start_time, '%Y-%m'), 'all']) AS period FROM songplays)
WHERE user_id IS NOT NULL GROUP BY ALL"""

EXACT_SESSION_LENGTHS_SQL = f"""
SELECT unnest([IF(bool_or(level = 'paid'), 'paid', 'free'), 'all']) AS tier,
       max(ts) - min(ts) AS length_ms
FROM staging_events WHERE {_IN_TIMED_SESSION} GROUP BY user_id, session_id"""

EXACT_MONTHLY_SONG_PLAYS_SQL = """
SELECT *, (sum(plays) OVER (PARTITION BY month_start))::BIGINT AS month_plays
FROM (SELECT date_trunc('month', make_timestamp(ts * 1000))::DATE AS month_start, artist, song,
             count(*) AS plays
      FROM staging_events
      WHERE page = 'NextSong' AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
      GROUP BY ALL)"""
