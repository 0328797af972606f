-- unknown status codes: DuckDB statement of the expected rows.
WITH per_series AS (
  SELECT statusCode, service, env, count(*) AS n
  FROM request_logs
  WHERE statusCode IS NOT NULL AND statusCode NOT IN (SELECT status_code FROM status_codes)
  GROUP BY statusCode, service, env
)
SELECT statusCode, CAST(sum(n) AS BIGINT) AS requests, CAST(count(*) AS BIGINT) AS series
FROM per_series GROUP BY statusCode
