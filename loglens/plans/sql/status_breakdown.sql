-- status breakdown: DuckDB statement of the expected rows.
WITH labelled AS (
  SELECT r.*, c.label, c.status_class, c.retryable
  FROM request_logs r LEFT JOIN status_codes c ON r.statusCode = c.status_code
), c AS (
  SELECT service, env, status_class, label, CAST(count(*) AS BIGINT) AS requests
  FROM labelled GROUP BY service, env, status_class, label
)
SELECT *, requests / sum(requests) OVER (PARTITION BY service, env) AS share FROM c
