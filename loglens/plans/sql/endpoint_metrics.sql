-- endpoint metrics: DuckDB statement of the expected rows.
WITH routed AS (
  SELECT service, level, CASE WHEN isnan(responseTime) THEN NULL ELSE responseTime END AS rt,
         nullif(regexp_extract(message, '^[ \t\r\n]*([A-Z]+) /', 1), '') AS method,
         nullif(regexp_extract(message, '^[ \t\r\n]*[A-Z]+ (/[^ \t\r\n]*)', 1), '') AS path
  FROM request_logs
), named AS (
  SELECT *, array_to_string([CASE WHEN regexp_full_match(x, '[0-9]+') THEN '{id}' ELSE x END FOR x IN string_split(path, '/')], '/') AS route
  FROM routed
), grouped AS (
  SELECT service, method, route, count(*) AS totalLogs, round(CAST(avg(CAST(rt AS DECIMAL(28, 10))) AS DECIMAL(28, 10)), 2) AS avgResponseTime,
         count(*) FILTER (level = 'ERROR') AS errorCount, coalesce(sum(rt), 0) AS spent
  FROM named GROUP BY service, method, route
)
SELECT service, method, route, totalLogs, CAST(avgResponseTime AS DOUBLE) AS avgResponseTime, errorCount,
       CAST(round(CAST(errorCount * 100 AS DECIMAL(28, 10)) / totalLogs, 2) AS DOUBLE) AS errorRate,
       spent / nullif(sum(spent) OVER (PARTITION BY service), 0) AS time_share
FROM grouped
