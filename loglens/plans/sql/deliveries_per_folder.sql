-- deliveries per folder: DuckDB statement of the expected rows.
WITH l AS (
  SELECT file_name, line_no, arrived_at, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM log_lines
), o AS (
  SELECT file_name, line_no, arrived_at, CAST(t AS JSON) AS j FROM l
  WHERE t <> '' AND CASE WHEN json_valid(t) THEN json_type(CAST(t AS JSON)) = 'OBJECT' ELSE false END
),
kinds AS (
  SELECT file_name, line_no, arrived_at, t,
         CASE WHEN t = '' THEN 'blank'
              WHEN CASE WHEN json_valid(t) THEN json_type(CAST(t AS JSON)) = 'OBJECT' ELSE false END THEN 'record'
              ELSE 'bad' END AS kind
  FROM l
), ids AS (
  SELECT k.*, CASE WHEN kind = 'record' AND json_type(CAST(t AS JSON), '$.log_id') IN ('BIGINT', 'UBIGINT')
                   THEN TRY_CAST(json_extract(CAST(t AS JSON), '$.log_id') AS BIGINT) END AS log_id
  FROM kinds k
)
SELECT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder, strftime(arrived_at, '%Y-%m-%d') AS arrival_date,
       CAST(count(DISTINCT file_name) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS lines,
       CAST(count_if(kind = 'bad') AS BIGINT) AS bad_lines, CAST(count_if(kind = 'record') AS BIGINT) AS records,
       CAST(count_if(kind = 'record' AND log_id IN (SELECT log_id FROM request_logs WHERE log_id IS NOT NULL)) AS BIGINT) AS redelivered
FROM ids GROUP BY folder, arrival_date
