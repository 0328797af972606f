-- deduplicated service metrics: DuckDB statement of the expected rows.
SELECT service, env,
       CAST(count(*) AS BIGINT) AS totalLogs,
       CAST(round(CAST(CAST(CAST(avg(TRY_CAST(CASE WHEN isnan(responseTime) THEN NULL ELSE responseTime END AS DECIMAL(38, 10))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avgResponseTime,
       CAST(count_if(coalesce(level = 'ERROR', false)) AS BIGINT) AS errorCount,
       CAST(round(CAST(CAST(CAST(count_if(coalesce(level = 'ERROR', false)) AS DOUBLE) / count(*) * 100 AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS errorRate
FROM (SELECT DISTINCT ON (log_id) * FROM request_logs) GROUP BY service, env
