-- daily latency shift: DuckDB statement of the expected rows.
WITH timed AS (  -- event_time: the parsed time in UTC, NULL unless it has an accepted layout
  SELECT * EXCLUDE (_s), timezone('UTC', TRY_CAST(CASE
      WHEN NOT regexp_full_match(_s, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?') THEN NULL
      WHEN regexp_matches(_s, '.{10}.*(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(_s, '^(.{10})(Z|[+-].{5})$', '\1T00:00:00\2')
      ELSE _s || CASE WHEN length(_s) = 10 THEN 'T00:00:00' ELSE '' END || 'Z' END AS TIMESTAMPTZ)) AS event_time
  FROM (SELECT *, regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS _s FROM request_logs)
), rt AS (
  SELECT service, env, CAST(event_time AS DATE) AS d, responseTime AS r FROM timed
  WHERE event_time IS NOT NULL AND responseTime IS NOT NULL AND NOT isnan(responseTime)
)
SELECT a.service, a.env, strftime(a.d, '%Y-%m-%d') AS date, count(DISTINCT a.i) AS requests, count(DISTINCT b.i) AS requests_before,
       avg(CASE WHEN a.r > b.r THEN 1.0 WHEN a.r = b.r THEN 0.5 ELSE 0.0 END) AS slower
FROM (SELECT *, row_number() OVER () AS i FROM rt) a JOIN (SELECT *, row_number() OVER () AS i FROM rt) b
  ON a.service IS NOT DISTINCT FROM b.service AND a.env IS NOT DISTINCT FROM b.env AND b.d = a.d - 1
GROUP BY a.service, a.env, a.d
