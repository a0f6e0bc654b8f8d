"""DuckDB reference queries for the exactly computable model outputs, over the tables in a data directory.

Tests compare the Spark results with these queries; the library does not run them.
"""

from playmart.plans.sql import STAR

SIMILAR_LISTENERS_SQL = f"""WITH {STAR},
heard AS (
    SELECT user_id, song_id, count(*) OVER (PARTITION BY user_id) AS n
    FROM songplays WHERE user_id IS NOT NULL GROUP BY 1, 2 QUALIFY n >= 10)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_songs,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM heard a JOIN heard b ON a.song_id = b.song_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n HAVING similarity >= 0.5"""

LISTENING_TIME_SHARES_SQL = f"""WITH {STAR}
SELECT user_id, avg((part = 0)::INT) AS night_share, avg((part = 1)::INT) AS morning_share,
       avg((part = 2)::INT) AS afternoon_share, avg((part = 3)::INT) AS evening_share,
       avg((isodow(start_time) > 5)::INT) AS weekend_share
FROM (SELECT *, hour(start_time) // 6 AS part FROM songplays)
WHERE user_id IS NOT NULL GROUP BY user_id"""

CHURN_OUTCOMES_SQL = """
SELECT user_id, IF(user_id % 5 = 0, 'test', 'train') AS split, max(ts) < cutoff AS churned
FROM (SELECT user_id, ts, max(ts) OVER () - 2419200000 AS cutoff
      FROM staging_events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
GROUP BY user_id, cutoff HAVING min(ts) < cutoff"""
