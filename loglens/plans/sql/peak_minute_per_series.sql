-- peak minute per series: DuckDB statement of the expected rows.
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
), tpm AS (
  SELECT service, env, date_trunc('minute', event_time) AS minute,
         CAST(count(*) AS BIGINT) AS requests, count(*) / 60.0 AS requests_per_second
  FROM logs WHERE event_time IS NOT NULL GROUP BY service, env, minute
)
SELECT service, env, minute, requests FROM tpm
QUALIFY row_number() OVER (PARTITION BY service, env ORDER BY requests DESC, minute ASC) = 1
