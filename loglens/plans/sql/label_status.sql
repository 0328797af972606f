-- label status: DuckDB statement of the expected rows.
WITH dim(statusCode, statusLabel) AS (
  VALUES (200, 'ok'), (400, 'bad_request'), (401, 'auth_error'),
         (403, 'forbidden'), (404, 'not_found'), (500, 'server_error')
)
SELECT r.*, d.statusLabel FROM request_logs r JOIN dim d ON r.statusCode = d.statusCode
