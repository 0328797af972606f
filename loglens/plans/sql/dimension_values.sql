-- dimension values: DuckDB statement of the expected rows.
WITH pm AS (
  SELECT nullif(service, '') AS service, nullif(env, '') AS env,
         CAST(count(*) AS BIGINT) AS totalLogs,
       CAST(round(CAST(CAST(CAST(avg(TRY_CAST(CASE WHEN isnan(responseTime) THEN NULL ELSE responseTime END AS DECIMAL(38, 10))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avgResponseTime,
       CAST(count_if(coalesce(level = 'ERROR', false)) AS BIGINT) AS errorCount,
       CAST(round(CAST(CAST(CAST(count_if(coalesce(level = 'ERROR', false)) AS DOUBLE) / count(*) * 100 AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS errorRate
  FROM request_logs GROUP BY request_logs.service, request_logs.env
), v AS (
  SELECT DISTINCT 'service' AS dimension, service AS value FROM pm WHERE service IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'env' AS dimension, env AS value FROM pm WHERE env IS NOT NULL
)
SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position, value
FROM v
