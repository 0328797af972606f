-- anomalies by hour: DuckDB statement of the expected rows.
WITH logs AS (
  SELECT * EXCLUDE (_s), CASE WHEN regexp_full_match(_s, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_strptime(
        regexp_extract(_s, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?', 1) || 'T'
        || coalesce(nullif(regexp_extract(_s, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?', 2), ''), '00:00:00') || '.'
        || rpad(regexp_extract(_s, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?', 3), 6, '0')
        || CASE WHEN regexp_extract(_s, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?', 4) IN ('', 'Z') THEN '+00:00'
                ELSE regexp_extract(_s, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?', 4) END,
        '%Y-%m-%dT%H:%M:%S.%f%z')) END AS event_time
  FROM (SELECT *, regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS _s FROM request_logs)
),
s AS (
  SELECT log_id, service, env, CASE WHEN isnan(responseTime) THEN NULL ELSE responseTime END AS responseTime, "timestamp", level, event_time AS _t
  FROM logs
), scored AS (
  SELECT *,
         avg(responseTime) OVER w AS mean_rt,
         stddev_samp(responseTime) OVER w AS std_rt,
         lag(responseTime) OVER o AS prev_rt
  FROM s
  WINDOW o AS (PARTITION BY service, env ORDER BY _t ASC NULLS FIRST, log_id ASC NULLS FIRST),
         w AS (o ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
), flags AS (
  SELECT *,
         CASE WHEN responseTime IS NOT NULL AND std_rt <> 0
              THEN (responseTime - mean_rt) / std_rt END AS z_score,
         CASE WHEN prev_rt <> 0 THEN (responseTime - prev_rt) / prev_rt END AS delta
  FROM scored
), final AS (
  SELECT *,
         CAST(CASE WHEN abs(z_score) > 3 THEN 1 ELSE 0 END AS INTEGER) AS is_anomaly,
         CAST(CASE WHEN delta > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS is_spike
  FROM flags
)
SELECT service, env, date_trunc('hour', _t) AS hour_start, CAST(count(*) AS BIGINT) AS anomalies,
       max(abs(z_score)) AS max_abs_z
FROM final WHERE is_anomaly = 1 AND _t IS NOT NULL GROUP BY service, env, hour_start
