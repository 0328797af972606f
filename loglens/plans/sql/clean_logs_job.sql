-- clean logs job: DuckDB statement of the expected rows.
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
cleaned AS (
  SELECT log_id, event_time AS "timestamp", service, level, message,
         coalesce(responseTime, 0.0) AS responseTime, coalesce(statusCode, 0) AS statusCode, host,
         CASE WHEN env IN ('prod', 'dev') THEN env ELSE 'unknown' END AS env, received_at,
         strftime(event_time, '%Y-%m-%d') AS date, CAST(hour(event_time) AS INTEGER) AS hour
  FROM logs WHERE event_time IS NOT NULL AND service IS NOT NULL
)
SELECT * FROM cleaned
