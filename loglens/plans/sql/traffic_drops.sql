-- traffic drops: DuckDB statement of the expected rows.
WITH timed AS (  -- event_time: the parsed time in UTC, NULL unless it has an accepted layout
  SELECT * EXCLUDE (_s), timezone('UTC', TRY_CAST(CASE
      WHEN NOT regexp_full_match(_s, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?') THEN NULL
      WHEN regexp_matches(_s, '.{10}.*(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(_s, '^(.{10})(Z|[+-].{5})$', '\1T00:00:00\2')
      ELSE _s || CASE WHEN length(_s) = 10 THEN 'T00:00:00' ELSE '' END || 'Z' END AS TIMESTAMPTZ)) AS event_time
  FROM (SELECT *, regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS _s FROM request_logs)
), hourly AS (
  SELECT service, env, date_trunc('hour', event_time) AS h, count(*) AS n FROM timed WHERE event_time IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT s.service, s.env, c.h, coalesce(x.n, 0) AS n
  FROM (SELECT DISTINCT service, env FROM hourly) s CROSS JOIN (SELECT DISTINCT h FROM hourly) c
  LEFT JOIN hourly x ON s.service IS NOT DISTINCT FROM x.service AND s.env IS NOT DISTINCT FROM x.env AND c.h = x.h
), usual AS (
  SELECT *, (sum(n) OVER k - n) / nullif(count(*) OVER k - 1, 0) AS expected
  FROM grid WINDOW k AS (PARTITION BY service, env, hour(h))
)
SELECT service, env, h AS hour_start, n AS requests, expected FROM usual WHERE expected >= 10 AND n < 0.5 * expected
