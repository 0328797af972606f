-- archive old logs: DuckDB statement of the expected rows.
SELECT *, CAST(received_at AS DATE) < (SELECT max(CAST(received_at AS DATE)) FROM request_logs) - 6 AS archived FROM request_logs
