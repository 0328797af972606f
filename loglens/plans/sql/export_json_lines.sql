-- export json lines: DuckDB statement of the expected rows.
SELECT * FROM request_logs
