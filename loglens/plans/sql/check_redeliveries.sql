-- check redeliveries: DuckDB statement of the expected rows.
WITH l AS (
  SELECT file_name, line_no, arrived_at, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM log_lines
), o AS (
  SELECT file_name, line_no, arrived_at, CAST(t AS JSON) AS j FROM l
  WHERE t <> '' AND CASE WHEN json_valid(t) THEN json_type(CAST(t AS JSON)) = 'OBJECT' ELSE false END
), parsed AS (
SELECT file_name, line_no, arrived_at,
       CASE WHEN json_type(j, '$.log_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.log_id') AS BIGINT) END AS log_id,
       CASE WHEN json_type(j, '$.timestamp') IS NULL OR json_type(j, '$.timestamp') = 'NULL' THEN NULL
            WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN j ->> '$.timestamp'
            ELSE CAST(json_extract(j, '$.timestamp') AS VARCHAR) END AS timestamp,
       CASE WHEN json_type(j, '$.service') IS NULL OR json_type(j, '$.service') = 'NULL' THEN NULL
            WHEN json_type(j, '$.service') = 'VARCHAR' THEN j ->> '$.service'
            ELSE CAST(json_extract(j, '$.service') AS VARCHAR) END AS service,
       CASE WHEN json_type(j, '$.level') IS NULL OR json_type(j, '$.level') = 'NULL' THEN NULL
            WHEN json_type(j, '$.level') = 'VARCHAR' THEN j ->> '$.level'
            ELSE CAST(json_extract(j, '$.level') AS VARCHAR) END AS level,
       CASE WHEN json_type(j, '$.message') IS NULL OR json_type(j, '$.message') = 'NULL' THEN NULL
            WHEN json_type(j, '$.message') = 'VARCHAR' THEN j ->> '$.message'
            ELSE CAST(json_extract(j, '$.message') AS VARCHAR) END AS message,
       CASE WHEN json_type(j, '$.responseTime') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(j, '$.responseTime') AS DOUBLE)
            WHEN json_type(j, '$.responseTime') = 'VARCHAR' AND j ->> '$.responseTime' = 'NaN'
            THEN CAST('NaN' AS DOUBLE) END AS responseTime,
       CASE WHEN json_type(j, '$.statusCode') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.statusCode') AS INTEGER) END AS statusCode,
       CASE WHEN json_type(j, '$.host') IS NULL OR json_type(j, '$.host') = 'NULL' THEN NULL
            WHEN json_type(j, '$.host') = 'VARCHAR' THEN j ->> '$.host'
            ELSE CAST(json_extract(j, '$.host') AS VARCHAR) END AS host,
       CASE WHEN json_type(j, '$.env') IS NULL OR json_type(j, '$.env') = 'NULL' THEN NULL
            WHEN json_type(j, '$.env') = 'VARCHAR' THEN j ->> '$.env'
            ELSE CAST(json_extract(j, '$.env') AS VARCHAR) END AS env
FROM o
)
SELECT file_name, line_no, log_id, list_filter([
  CASE WHEN p."timestamp" IS DISTINCT FROM r."timestamp" THEN 'timestamp' END,
  CASE WHEN p."service" IS DISTINCT FROM r."service" THEN 'service' END,
  CASE WHEN p."level" IS DISTINCT FROM r."level" THEN 'level' END,
  CASE WHEN p."message" IS DISTINCT FROM r."message" THEN 'message' END,
  CASE WHEN p."responseTime" IS DISTINCT FROM r."responseTime" THEN 'responseTime' END,
  CASE WHEN p."statusCode" IS DISTINCT FROM r."statusCode" THEN 'statusCode' END,
  CASE WHEN p."host" IS DISTINCT FROM r."host" THEN 'host' END,
  CASE WHEN p."env" IS DISTINCT FROM r."env" THEN 'env' END], lambda x: x IS NOT NULL) AS differing
FROM parsed p JOIN (SELECT DISTINCT ON (log_id) * FROM request_logs) r USING (log_id)
