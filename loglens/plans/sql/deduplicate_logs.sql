-- deduplicate logs: DuckDB statement of the expected rows.
SELECT * FROM (SELECT DISTINCT ON (log_id) * FROM request_logs)
