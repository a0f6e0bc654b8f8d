"""DuckDB reference queries for the matching jobs, over the tables in a data directory.

Tests compare the Spark results with these queries; the library does not run them. Fuzzy matching has
no reference query because DuckDB computes edit distance in bytes.
"""

from playmart.plans.sql import DISTINCT_EVENTS, STAR

_UNMATCHED_CTE = f"""{DISTINCT_EVENTS},
missed AS (
    FROM distinct_events ANTI JOIN staging_songs ON artist = artist_name AND song = title
    WHERE page = 'NextSong')"""

_NORMALIZE_SQL_TEMPLATE = (
    r"trim(regexp_replace(lower(nfc_normalize({})), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ')"
)

UNPLAYED_SONGS_SQL = f"WITH {STAR} FROM songs ANTI JOIN songplays USING (song_id)"

UNMATCHED_PLAYS_SQL = f"""WITH {_UNMATCHED_CTE}
SELECT artist, song,
       CASE WHEN artist IS NULL OR song IS NULL THEN 'missing_name'
            WHEN artist IN (SELECT artist_name FROM staging_songs) THEN 'unknown_title'
            ELSE 'unknown_artist' END AS reason,
       count(*) AS plays, count(DISTINCT user_id) AS listeners, min(ts) AS first_ts, max(ts) AS last_ts
FROM missed GROUP BY artist, song"""

AMBIGUOUS_CATALOG_TITLES_SQL = f"""WITH {DISTINCT_EVENTS}
SELECT *, plays * (songs - 1) AS surplus_matches
FROM (SELECT artist_name, title, count(DISTINCT song_id) AS songs, min(song_id) AS first_song_id,
             min(duration) AS min_duration, max(duration) AS max_duration,
             (SELECT count(*) FROM distinct_events
              WHERE page = 'NextSong' AND artist = artist_name AND song = title) AS plays
      FROM staging_songs WHERE artist_name IS NOT NULL AND title IS NOT NULL AND song_id IS NOT NULL
      GROUP BY artist_name, title HAVING count(DISTINCT song_id) > 1)"""

MATCH_PLAYS_BY_DURATION_SQL = """
SELECT staging_event_id, song_id, artist_id, abs(duration - length) AS gap_seconds,
       count(DISTINCT song_id) OVER (PARTITION BY staging_event_id) AS candidate_songs
FROM staging_events, staging_songs
WHERE page = 'NextSong' AND artist = artist_name AND song = title AND song_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY staging_event_id ORDER BY gap_seconds NULLS LAST, staging_song_id) = 1"""

MATCH_PLAYS_NORMALIZED_SQL = f"""WITH {_UNMATCHED_CTE}
SELECT artist, song, min(song_id) AS song_id, count(DISTINCT song_id) AS candidate_songs,
       count(DISTINCT staging_event_id) AS plays
FROM missed JOIN staging_songs
  ON {_NORMALIZE_SQL_TEMPLATE.format("artist")} = {_NORMALIZE_SQL_TEMPLATE.format("artist_name")}
 AND {_NORMALIZE_SQL_TEMPLATE.format("song")} = {_NORMALIZE_SQL_TEMPLATE.format("title")}
WHERE song_id IS NOT NULL GROUP BY artist, song"""

ARTIST_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, nullif(artist_name, '') AS name
    FROM staging_songs WHERE artist_id IS NOT NULL),
reachable (artist_id, other) AS (
    SELECT artist_id, artist_id FROM credits
    UNION
    SELECT r.artist_id, b.artist_id
    FROM reachable r JOIN credits a ON a.artist_id = r.other JOIN credits b ON b.name = a.name)
SELECT r.artist_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
       count(DISTINCT name) AS group_names
FROM reachable r JOIN credits c ON c.artist_id = r.other GROUP BY r.artist_id"""
