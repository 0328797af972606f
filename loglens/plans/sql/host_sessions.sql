-- host sessions: DuckDB statement of the expected rows.
WITH timed AS (  -- event_time: the parsed time in UTC, NULL unless it has an accepted layout
  SELECT * EXCLUDE (_s), timezone('UTC', TRY_CAST(CASE
      WHEN NOT regexp_full_match(_s, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?') THEN NULL
      WHEN regexp_matches(_s, '.{10}.*(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(_s, '^(.{10})(Z|[+-].{5})$', '\1T00:00:00\2')
      ELSE _s || CASE WHEN length(_s) = 10 THEN 'T00:00:00' ELSE '' END || 'Z' END AS TIMESTAMPTZ)) AS event_time
  FROM (SELECT *, regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS _s FROM request_logs)
), marked AS (
  SELECT host, event_time, coalesce(event_time - lag(event_time) OVER h > INTERVAL 1 HOUR, true) AS new
  FROM timed WHERE host IS NOT NULL AND event_time IS NOT NULL WINDOW h AS (PARTITION BY host ORDER BY event_time)
), numbered AS (
  SELECT *, sum(new::INT) OVER (PARTITION BY host ORDER BY event_time, new DESC ROWS UNBOUNDED PRECEDING) AS n FROM marked
), sessions AS (
  SELECT host, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS requests FROM numbered GROUP BY host, n
)
SELECT *, lead(started_at) OVER (PARTITION BY host ORDER BY started_at) AS silent_until FROM sessions
