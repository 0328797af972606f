-- daily service metrics: DuckDB statement of the expected rows.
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
)
SELECT service, env, strftime(event_time, '%Y-%m-%d') AS date,
       CAST(count(*) AS BIGINT) AS totalLogs,
       CAST(round(CAST(CAST(CAST(avg(TRY_CAST(CASE WHEN isnan(responseTime) THEN NULL ELSE responseTime END AS DECIMAL(38, 10))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avgResponseTime,
       CAST(count_if(coalesce(level = 'ERROR', false)) AS BIGINT) AS errorCount,
       CAST(round(CAST(CAST(CAST(count_if(coalesce(level = 'ERROR', false)) AS DOUBLE) / count(*) * 100 AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS errorRate
FROM logs WHERE event_time IS NOT NULL GROUP BY service, env, date
