-- latency incidents: DuckDB statement of the expected rows.
WITH timed AS (  -- event_time: the parsed time in UTC, NULL unless it has an accepted layout
  SELECT * EXCLUDE (_s), timezone('UTC', TRY_CAST(CASE
      WHEN NOT regexp_full_match(_s, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?') THEN NULL
      WHEN regexp_matches(_s, '.{10}.*(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(_s, '^(.{10})(Z|[+-].{5})$', '\1T00:00:00\2')
      ELSE _s || CASE WHEN length(_s) = 10 THEN 'T00:00:00' ELSE '' END || 'Z' END AS TIMESTAMPTZ)) AS event_time
  FROM (SELECT *, regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS _s FROM request_logs)
), rt AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time, TIMESTAMP '2000-01-01') AS w FROM timed
  WHERE event_time IS NOT NULL AND responseTime IS NOT NULL AND NOT isnan(responseTime)
), base AS (
  SELECT service, env, quantile_disc(responseTime, 0.5) AS baseline_ms FROM rt GROUP BY ALL
), slow AS (
  SELECT q.*, b.baseline_ms FROM (
    SELECT service, env, w, quantile_disc(responseTime, 0.5) AS m, count(*) AS n FROM rt GROUP BY ALL
  ) q JOIN base b ON q.service IS NOT DISTINCT FROM b.service AND q.env IS NOT DISTINCT FROM b.env
  WHERE m > 2 * baseline_ms
), islands AS (
  SELECT *, w - INTERVAL 5 MINUTE * row_number() OVER (PARTITION BY service, env ORDER BY w) AS island FROM slow
), incidents AS (
  SELECT service, env, min(w) AS started_at, max(w) + INTERVAL 5 MINUTE AS ended_at,
         CAST(sum(n) AS BIGINT) AS requests, baseline_ms, max(m) AS peak_ms
  FROM islands GROUP BY service, env, baseline_ms, island
)
SELECT * FROM incidents
