"""Independent DuckDB SQL over the raw tables, used to check the jobs.

Each statement reads the tables as views named track_dump, track_feed_lines
and lookup_requests, and restates a job's result independently of Spark: the
lenient typing is written again with DuckDB's regular expressions and
TRY_CAST.
"""

from __future__ import annotations

from cadenza.schema import (
    BOOL_COLUMNS, DOUBLE_COLUMNS, INT_COLUMNS, LONG_COLUMNS, TRACK_COLUMNS,
)

_INT_RE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
_DEC_RE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _typed(c: str) -> str:
    if c in INT_COLUMNS or c in LONG_COLUMNS:
        t = "INTEGER" if c in INT_COLUMNS else "BIGINT"
        digits = (f"regexp_extract({c}, '^\\s*([+-]?)', 1) || "
                  f"coalesce(nullif(regexp_extract({c}, '^\\s*[+-]?(\\d*)', 1), ''), '0')")
        return f"CASE WHEN regexp_matches({c}, '{_INT_RE}') THEN TRY_CAST({digits} AS {t}) END"
    if c in DOUBLE_COLUMNS:
        num = f"TRY_CAST(regexp_extract({c}, '^\\s*(\\S+)', 1) AS DOUBLE)"
        return (f"CASE WHEN regexp_matches({c}, '{_DEC_RE}') AND NOT isinf({num}) "
                f"THEN {num} END")
    if c in BOOL_COLUMNS:
        return f"CASE lower({c}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    return c


# The typed catalogue: every track_dump row with its 20 columns typed.
TYPED_TRACKS = "SELECT " + ", ".join(f"{_typed(c)} AS {c}" for c in TRACK_COLUMNS) + " FROM track_dump"

_WITH = f"WITH typed AS ({TYPED_TRACKS}) "
_COLS = ", ".join(TRACK_COLUMNS)
_FIRST_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in TRACK_COLUMNS)

TYPED_CATALOG = _WITH + "SELECT * FROM typed"

MEAN_POPULARITY_BY_GENRE = _WITH + """
SELECT track_genre, avg(popularity) AS mean_popularity FROM typed GROUP BY track_genre"""

MEAN_POPULARITY_BY_DURATION = _WITH + """
SELECT duration_ms / 1000.0::DOUBLE AS duration_sec, avg(popularity) AS mean_popularity
FROM typed GROUP BY 1"""

DURATION_POINTS = _WITH + """
SELECT duration_ms, popularity, duration_ms / 1000.0::DOUBLE AS duration_sec FROM typed"""

MEAN_POPULARITY_BY_KEY_MODE = _WITH + """
SELECT key, mode, avg(popularity) AS mean_popularity FROM typed GROUP BY key, mode"""

MEAN_POPULARITY_BY_ACOUSTIC_INSTRUMENTAL = _WITH + """
SELECT acousticness, instrumentalness, avg(popularity) AS mean_popularity
FROM typed GROUP BY acousticness, instrumentalness"""

MEAN_POPULARITY_BY_VALENCE = _WITH + """
SELECT valence, avg(popularity) AS mean_popularity FROM typed GROUP BY valence"""

MEAN_TEMPO_BY_GENRE = _WITH + """
SELECT track_genre, avg(tempo) AS avg_tempo FROM typed GROUP BY track_genre"""

MEAN_POPULARITY_BY_GENRE_OTHER_METRE = _WITH + """
SELECT track_genre, avg(popularity) AS avg_popularity FROM typed
WHERE time_signature <> 4 GROUP BY track_genre"""

MEAN_POPULARITY_BY_GENRE_FOUR_FOUR = _WITH + """
SELECT track_genre, avg(popularity) AS avg_popularity FROM typed
WHERE time_signature = 4 GROUP BY track_genre"""

MEAN_SPEECHINESS_BY_GENRE = _WITH + """
SELECT track_genre, avg(speechiness) AS avg_speechiness FROM typed GROUP BY track_genre"""

MEAN_INSTRUMENTALNESS_BY_GENRE = _WITH + """
SELECT track_genre, avg(instrumentalness) AS avg_instrumentalness FROM typed GROUP BY track_genre"""

SPEECH_INSTRUMENTAL_RATIO_BY_GENRE = _WITH + """
SELECT track_genre, avg(speechiness) AS avg_speechiness,
       avg(instrumentalness) AS avg_instrumentalness,
       avg(speechiness) / nullif(avg(instrumentalness), 0) AS avg_speech_instr_ratio
FROM typed GROUP BY track_genre"""

SPEECH_INSTRUMENTAL_RATIO_BY_NAMED_GENRE = _WITH + """
SELECT track_genre, avg(speechiness) AS avg_speechiness,
       avg(instrumentalness) AS avg_instrumentalness,
       avg(speechiness) / nullif(avg(instrumentalness), 0) AS avg_speech_instr_ratio
FROM typed WHERE track_genre IS NOT NULL GROUP BY track_genre"""

LOW_TIER_TRACKS = _WITH + "SELECT * FROM typed WHERE popularity <= 40"
MEDIUM_TIER_TRACKS = _WITH + "SELECT * FROM typed WHERE popularity > 40 AND popularity <= 80"
HIGH_TIER_TRACKS = _WITH + "SELECT * FROM typed WHERE popularity > 80"
FOUR_FOUR_TRACKS = _WITH + "SELECT * FROM typed WHERE time_signature = 4"
OTHER_METRE_TRACKS = _WITH + "SELECT * FROM typed WHERE time_signature <> 4"

_TIER = """CASE WHEN popularity <= 40 THEN 'low'
            WHEN popularity <= 80 THEN 'medium'
            WHEN popularity > 80 THEN 'high' END"""

TRACKS_WITH_TIER = _WITH + f"SELECT *, {_TIER} AS tier FROM typed"

TIERED_TRACKS = _WITH + f"SELECT *, {_TIER} AS tier FROM typed WHERE popularity IS NOT NULL"

GENRE_REPORT_CARD = _WITH + """
SELECT track_genre, count(*) AS tracks, avg(popularity) AS mean_popularity,
       avg(CASE WHEN time_signature = 4 THEN popularity END) AS four_four_popularity,
       avg(CASE WHEN time_signature <> 4 THEN popularity END) AS other_metre_popularity,
       avg(tempo) AS avg_tempo, avg(speechiness) AS avg_speechiness,
       avg(instrumentalness) AS avg_instrumentalness,
       avg(speechiness) / nullif(avg(instrumentalness), 0) AS avg_speech_instr_ratio
FROM typed GROUP BY track_genre"""

TIER_COUNTS_BY_GENRE = _WITH + """
SELECT track_genre,
       count(*) FILTER (WHERE popularity <= 40) AS low,
       count(*) FILTER (WHERE popularity > 40 AND popularity <= 80) AS medium,
       count(*) FILTER (WHERE popularity > 80) AS high,
       count(*) FILTER (WHERE popularity IS NULL) AS untiered
FROM typed GROUP BY track_genre"""

METRE_SHARE_BY_GENRE = _WITH + """
SELECT track_genre,
       count(*) FILTER (WHERE time_signature = 4) AS four_four,
       count(*) FILTER (WHERE time_signature <> 4) AS other_metre,
       count(*) FILTER (WHERE time_signature IS NULL) AS no_metre,
       count(*) FILTER (WHERE time_signature = 4)::DOUBLE
         / nullif(count(time_signature), 0) AS four_four_share
FROM typed GROUP BY track_genre"""

DUPLICATED_RAW_ROWS = f"""
SELECT {_COLS}, count(*) AS copies FROM track_dump
GROUP BY ALL HAVING count(*) >= 2"""

RAW_VALUE_REJECTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS present, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_typed(c)}) IS NULL) AS rejected FROM track_dump"
    for c in TRACK_COLUMNS if c not in ("track_id", "artists", "album_name", "track_name", "track_genre"))

FIRST_ROWS_PREVIEW = _WITH + f"SELECT * FROM typed ORDER BY {_FIRST_ORDER} LIMIT 5"

FIRST_TRACK_PER_NAME = _WITH + f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY track_name ORDER BY {_FIRST_ORDER}) AS rn
  FROM typed WHERE track_name IS NOT NULL) ranked
WHERE rn = 1"""

TRACK_DETAIL_CARDS = _WITH + """
SELECT track_id, track_name, artists, album_name, duration_ms,
       CASE WHEN track_genre IS NULL OR track_genre = '' THEN 'N/A' ELSE track_genre END AS genre_label,
       coalesce(CAST(key AS VARCHAR), 'N/A') AS key_label,
       popularity, popularity / 100.0::DOUBLE AS popularity_fraction
FROM typed"""

TRACK_AUDIO_PROFILES = _WITH + """
SELECT track_id, position, feature, value FROM (
  SELECT track_id, 1 AS position, 'danceability' AS feature, danceability AS value FROM typed
  UNION ALL SELECT track_id, 2, 'energy', energy FROM typed
  UNION ALL SELECT track_id, 3, 'loudness', loudness FROM typed
  UNION ALL SELECT track_id, 4, 'liveness', liveness FROM typed
  UNION ALL SELECT track_id, 5, 'acousticness', acousticness FROM typed
  UNION ALL SELECT track_id, 6, 'tempo', tempo FROM typed)"""

MULTI_GENRE_TRACKS = _WITH + """
SELECT track_id, count(DISTINCT track_genre) AS genres,
       list_sort(list(DISTINCT track_genre) FILTER (WHERE track_genre IS NOT NULL)) AS genre_list
FROM typed GROUP BY track_id HAVING count(DISTINCT track_genre) >= 2"""

ARTIST_TRACK_COUNTS = _WITH + """
SELECT artist, count(*) AS listings, count(DISTINCT track_id) AS tracks FROM (
  SELECT DISTINCT rid, track_id, artist FROM (
    SELECT row_number() OVER () AS rid, track_id,
           unnest(string_split(artists, ';')) AS artist
    FROM typed WHERE artists IS NOT NULL)
  WHERE artist <> '')
GROUP BY artist"""

NAME_COLLISIONS = _WITH + f"""
SELECT c.track_name, c.track_ids, f.track_id AS chosen_track_id FROM (
  SELECT track_name, count(DISTINCT track_id) AS track_ids FROM typed
  WHERE track_name IS NOT NULL GROUP BY track_name HAVING count(DISTINCT track_id) >= 2) c
JOIN ({FIRST_TRACK_PER_NAME.replace(_WITH, '')}) f USING (track_name)"""

# Unicode white space, as Java's (?U)\\s defines it.
_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CLEANED_SEARCH_TERMS = f"""
SELECT DISTINCT request_id, term,
       regexp_replace(term, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS clean_term
FROM lookup_requests"""

RESOLVED_REQUESTS = _WITH + f"""
, first_names AS ({FIRST_TRACK_PER_NAME.replace(_WITH, '')})
, reqs AS ({CLEANED_SEARCH_TERMS})
SELECT r.request_id, r.term, f.track_id IS NOT NULL AS found,
       {", ".join("f." + c for c in TRACK_COLUMNS)}
FROM reqs r LEFT JOIN first_names f
  ON r.clean_term = f.track_name AND r.clean_term <> ''"""

DAILY_HIT_RATE = f"""
WITH resolved AS ({RESOLVED_REQUESTS.replace('SELECT r.request_id, r.term,', 'SELECT r.request_id, r.term, q.requested_at,').replace('FROM reqs r LEFT JOIN', 'FROM reqs r JOIN (SELECT DISTINCT request_id, requested_at FROM lookup_requests) q USING (request_id) LEFT JOIN')})
SELECT CAST(requested_at AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE found) AS found,
       count(*) FILTER (WHERE found)::DOUBLE / count(*) AS hit_rate
FROM resolved GROUP BY 1"""

REDELIVERED_FILES = """
WITH lines AS (SELECT DISTINCT file_name, landed_at, line_no, line FROM track_feed_lines),
deliveries AS (
  SELECT file_name, landed_at,
         list(CAST(line_no AS VARCHAR) || chr(1) || line ORDER BY line_no, line) AS content
  FROM lines GROUP BY file_name, landed_at)
SELECT file_name, count(*) AS deliveries, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at, count(DISTINCT content) = 1 AS identical
FROM deliveries GROUP BY file_name HAVING count(*) >= 2"""

HOURLY_REQUESTS = f"""
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE term IS NULL
                        OR regexp_replace(term, '^{_SPACE}+|{_SPACE}+$', '', 'g') = '') AS empty_terms
FROM (SELECT DISTINCT request_id, requested_at, term FROM lookup_requests)
GROUP BY 1"""

LOOSE_NAME_MATCHES = _WITH + f"""
, first_names AS ({FIRST_TRACK_PER_NAME.replace(_WITH, '')})
, reqs AS ({CLEANED_SEARCH_TERMS})
, misses AS (
  SELECT r.request_id, r.clean_term FROM reqs r LEFT JOIN first_names f
    ON r.clean_term = f.track_name AND r.clean_term <> ''
  WHERE f.track_id IS NULL AND r.clean_term IS NOT NULL AND r.clean_term <> '')
, names AS (
  SELECT lower(nfc_normalize(track_name)) AS folded, min(track_name) AS suggested_name
  FROM typed WHERE track_name IS NOT NULL GROUP BY 1)
SELECT m.request_id, m.clean_term, n.suggested_name
FROM misses m JOIN names n ON lower(nfc_normalize(m.clean_term)) = n.folded"""

_RESOLVED_WITH_TERMS = _WITH + f"""
, first_names AS ({FIRST_TRACK_PER_NAME.replace(_WITH, '')})
, reqs AS ({CLEANED_SEARCH_TERMS})
, resolved AS (
  SELECT r.request_id, r.clean_term, f.track_id, f.track_name, f.track_id IS NOT NULL AS found
  FROM reqs r LEFT JOIN first_names f ON r.clean_term = f.track_name AND r.clean_term <> '')
"""

TOP_UNMATCHED_TERMS = _RESOLVED_WITH_TERMS + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, clean_term) AS INTEGER) AS rank,
       clean_term, requests
FROM (SELECT clean_term, count(*) AS requests FROM resolved
      WHERE NOT found AND clean_term IS NOT NULL AND clean_term <> '' GROUP BY clean_term)
ORDER BY requests DESC, clean_term LIMIT 100"""

TOP_REQUESTED_TRACKS = _RESOLVED_WITH_TERMS + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, track_id) AS INTEGER) AS rank,
       track_id, track_name, requests
FROM (SELECT track_id, min(track_name) AS track_name, count(*) AS requests FROM resolved
      WHERE found GROUP BY track_id)
ORDER BY requests DESC, track_id LIMIT 50"""

_FEATURES = ["duration_ms", "danceability", "energy", "loudness", "speechiness", "acousticness",
             "instrumentalness", "liveness", "valence", "tempo"]


def _correlations(scope: str, genre: str, group: str) -> str:
    return " UNION ALL ".join(f"""
SELECT '{scope}' AS scope, {genre} AS track_genre, '{c}' AS feature, count(*) FILTER (WHERE popularity + {c} IS NOT NULL) AS n,
       CASE WHEN min({c}) FILTER (WHERE popularity IS NOT NULL) < max({c}) FILTER (WHERE popularity IS NOT NULL)
             AND min(popularity) FILTER (WHERE {c} IS NOT NULL) < max(popularity) FILTER (WHERE {c} IS NOT NULL)
            THEN corr(popularity, {c}) END AS correlation
FROM typed {group}""" for c in _FEATURES)


POPULARITY_CORRELATIONS = (_WITH + _correlations("catalogue", "NULL::VARCHAR", "HAVING count(*) > 0") + " UNION ALL "
                           + _correlations("genre", "track_genre", "GROUP BY track_genre"))

RECORDING_GROUPS = _WITH + """
, tracks AS (
  SELECT track_id, min(track_name) AS name, min(artists) AS artists, min(duration_ms) AS duration_ms
  FROM typed GROUP BY track_id)
, keyed AS (
  SELECT track_id, duration_ms, lower(nfc_normalize(name)) AS name,
         list_sort(list_distinct(list_transform(list_filter(string_split(artists, ';'), lambda a: a <> ''),
                                                lambda a: lower(nfc_normalize(a))))) AS credits
  FROM tracks)
, marked AS (
  SELECT *, CASE WHEN duration_ms - lag(duration_ms) OVER w <= 2000 THEN 0 ELSE 1 END AS starts FROM keyed
  WHERE name IS NOT NULL AND len(credits) > 0 AND duration_ms IS NOT NULL
  WINDOW w AS (PARTITION BY name, credits ORDER BY duration_ms, track_id))
, runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY name, credits ORDER BY duration_ms, track_id) AS run FROM marked)
SELECT track_id, min(track_id) OVER w AS recording_id, count(*) OVER w AS tracks
FROM runs WINDOW w AS (PARTITION BY name, credits, run)
UNION ALL
SELECT track_id, track_id, 1 FROM keyed WHERE track_id NOT IN (SELECT track_id FROM runs)"""

SEARCH_DEMAND_SPIKES = f"""
WITH counted AS (
  SELECT lower(nfc_normalize(regexp_replace(term, '^{_SPACE}+|{_SPACE}+$', '', 'g'))) AS term,
         date_trunc('hour', requested_at) AS hour_start, count(DISTINCT request_id) AS requests
  FROM lookup_requests GROUP BY 1, 2)
, based AS (
  SELECT *, (SELECT coalesce(sum(o.requests), 0) FROM counted o WHERE o.term = c.term
             AND o.hour_start >= c.hour_start - INTERVAL 168 HOUR AND o.hour_start < c.hour_start) / 168.0::DOUBLE AS baseline
  FROM counted c WHERE term <> '')
SELECT term, hour_start, requests, baseline, requests >= 3 AND requests > 5 * baseline AS is_spike FROM based"""
