-- latency by status class: DuckDB statement of the expected rows.
WITH labelled AS (
  SELECT r.*, c.label, c.status_class, c.retryable
  FROM request_logs r LEFT JOIN status_codes c ON r.statusCode = c.status_code
)
SELECT service, env, status_class, CAST(count(*) AS BIGINT) AS requests,
       CAST(round(CAST(CAST(CAST(avg(TRY_CAST(CASE WHEN isnan(responseTime) THEN NULL ELSE responseTime END AS DECIMAL(38, 10))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avgResponseTime,
       max(CASE WHEN isnan(responseTime) THEN NULL ELSE responseTime END) AS max_response_time
FROM labelled GROUP BY service, env, status_class
