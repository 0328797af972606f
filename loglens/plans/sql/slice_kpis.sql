-- slice kpis: DuckDB statement of the expected rows.
WITH pm AS (
  SELECT nullif(service, '') AS service, nullif(env, '') AS env,
         CAST(count(*) AS BIGINT) AS totalLogs,
       CAST(round(CAST(CAST(CAST(avg(TRY_CAST(CASE WHEN isnan(responseTime) THEN NULL ELSE responseTime END AS DECIMAL(38, 10))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avgResponseTime,
       CAST(count_if(coalesce(level = 'ERROR', false)) AS BIGINT) AS errorCount,
       CAST(round(CAST(CAST(CAST(count_if(coalesce(level = 'ERROR', false)) AS DOUBLE) / count(*) * 100 AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS errorRate
  FROM request_logs GROUP BY request_logs.service, request_logs.env
)
SELECT CAST(coalesce(sum(totalLogs), 0) AS BIGINT) AS total_logs,
       CAST(round(CAST(CAST(CAST(avg(TRY_CAST(avgResponseTime AS DECIMAL(38, 10))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_response_time,
       CAST(round(CAST(CAST(CAST(avg(TRY_CAST(errorRate AS DECIMAL(38, 10))) AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS error_rate
FROM pm WHERE service = 'edge-gateway' AND env = 'prod'
