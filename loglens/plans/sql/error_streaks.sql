-- error streaks: DuckDB statement of the expected rows.
WITH timed AS (  -- event_time: the parsed time in UTC, NULL unless it has an accepted layout
  SELECT * EXCLUDE (_s), timezone('UTC', TRY_CAST(CASE
      WHEN NOT regexp_full_match(_s, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?') THEN NULL
      WHEN regexp_matches(_s, '.{10}.*(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(_s, '^(.{10})(Z|[+-].{5})$', '\1T00:00:00\2')
      ELSE _s || CASE WHEN length(_s) = 10 THEN 'T00:00:00' ELSE '' END || 'Z' END AS TIMESTAMPTZ)) AS event_time
  FROM (SELECT *, regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS _s FROM (SELECT DISTINCT ON (log_id) * FROM request_logs))
), numbered AS (
  SELECT service, env, event_time, log_id, coalesce(level = 'ERROR', false) AS failed,
         row_number() OVER (PARTITION BY service, env ORDER BY event_time, log_id)
         - row_number() OVER (PARTITION BY service, env, coalesce(level = 'ERROR', false) ORDER BY event_time, log_id) AS run
  FROM timed WHERE event_time IS NOT NULL
), streaks AS (
  SELECT service, env, count(*) AS errors, min(event_time) AS started_at, max(event_time) AS ended_at
  FROM numbered WHERE failed GROUP BY service, env, run
)
SELECT * FROM streaks
QUALIFY row_number() OVER (PARTITION BY service, env ORDER BY errors DESC, started_at, ended_at) = 1
