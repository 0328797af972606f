-- validate log records: DuckDB statement of the expected rows.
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
SELECT log_id,
       list_filter([
         CASE WHEN event_time IS NULL THEN 'bad_timestamp' END,
         CASE WHEN service IS NULL THEN 'no_service' END,
         CASE WHEN statusCode IS NULL THEN 'no_status' END,
         CASE WHEN env IS NULL OR env NOT IN ('prod', 'dev') THEN 'env_not_allowed' END,
         CASE WHEN responseTime IS NULL OR isnan(responseTime) THEN 'no_latency' END
       ], lambda x: x IS NOT NULL) AS reasons,
       (event_time IS NOT NULL AND service IS NOT NULL) AS kept
FROM logs
