-- host latency outliers: DuckDB statement of the expected rows.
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
), timed AS (
  SELECT service, env, date_trunc('hour', event_time) AS hour_start, host,
         TRY_CAST(CASE WHEN isnan(responseTime) THEN NULL ELSE responseTime END AS DECIMAL(38, 10)) AS rt
  FROM logs WHERE event_time IS NOT NULL
), per_host AS (
  SELECT service, env, hour_start, host, CAST(count(rt) AS BIGINT) AS requests,
         CAST(avg(rt) AS DOUBLE) AS host_mean_raw
  FROM timed WHERE host IS NOT NULL GROUP BY service, env, hour_start, host
), per_series AS (
  SELECT service, env, hour_start, CAST(avg(rt) AS DOUBLE) AS series_mean_raw
  FROM timed GROUP BY service, env, hour_start
)
SELECT h.service, h.env, h.hour_start, h.host, h.requests,
       CAST(round(CAST(CAST(h.host_mean_raw AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS host_mean,
       CAST(round(CAST(CAST(s.series_mean_raw AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS series_mean,
       h.host_mean_raw / s.series_mean_raw AS ratio
FROM per_host h JOIN per_series s
  ON h.service IS NOT DISTINCT FROM s.service AND h.env IS NOT DISTINCT FROM s.env
 AND h.hour_start = s.hour_start
WHERE h.requests >= 5 AND s.series_mean_raw > 0 AND h.host_mean_raw / s.series_mean_raw > 2.0
