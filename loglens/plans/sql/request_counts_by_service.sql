-- request counts by service: DuckDB statement of the expected rows.
SELECT service, CAST(count(*) AS BIGINT) AS requests FROM request_logs GROUP BY service
