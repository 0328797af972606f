-- series skew report: DuckDB statement of the expected rows.
WITH per_host AS (
  SELECT service, env, host, count(*) AS n FROM request_logs GROUP BY service, env, host
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY service, env ORDER BY (host IS NULL), n DESC, host) AS r
  FROM per_host
), per_series AS (
  SELECT service, env, CAST(sum(n) AS BIGINT) AS rows, CAST(count(host) AS BIGINT) AS hosts,
         max(CASE WHEN r = 1 AND host IS NOT NULL THEN host END) AS top_host,
         CAST(max(CASE WHEN r = 1 AND host IS NOT NULL THEN n END) AS BIGINT) AS top_host_rows
  FROM ranked GROUP BY service, env
)
SELECT service, env, rows, rows / sum(rows) OVER () AS share, hosts, top_host, top_host_rows,
       top_host_rows / rows AS top_host_share
FROM per_series
