-- label status catalog: DuckDB statement of the expected rows.
WITH labelled AS (
  SELECT r.*, c.label, c.status_class, c.retryable
  FROM request_logs r LEFT JOIN status_codes c ON r.statusCode = c.status_code
)
SELECT * FROM labelled
