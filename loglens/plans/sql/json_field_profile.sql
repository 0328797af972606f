-- json field profile: DuckDB statement of the expected rows.
WITH objects AS (
  SELECT CAST(trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS JSON) AS j FROM log_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(CAST(line AS JSON)) = 'OBJECT' ELSE false END
), fields AS (
  SELECT DISTINCT o.n, e.key AS field, CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'decimal' WHEN 'BIGINT' THEN 'integer'
         WHEN 'UBIGINT' THEN 'integer' ELSE lower(e.type) END AS json_type
  FROM (SELECT row_number() OVER () AS n, j FROM objects) o, json_each(o.j) e
)
SELECT field, json_type, count(*) AS lines,
       field IN ('log_id', 'timestamp', 'service', 'level', 'message', 'responseTime', 'statusCode', 'host', 'env') AS declared
FROM fields GROUP BY field, json_type
