-- error signatures: DuckDB statement of the expected rows.
WITH timed AS (  -- event_time: the parsed time in UTC, NULL unless it has an accepted layout
  SELECT * EXCLUDE (_s), timezone('UTC', TRY_CAST(CASE
      WHEN NOT regexp_full_match(_s, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?') THEN NULL
      WHEN regexp_matches(_s, '.{10}.*(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(_s, '^(.{10})(Z|[+-].{5})$', '\1T00:00:00\2')
      ELSE _s || CASE WHEN length(_s) = 10 THEN 'T00:00:00' ELSE '' END || 'Z' END AS TIMESTAMPTZ)) AS event_time
  FROM (SELECT *, regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS _s FROM request_logs)
), errors AS (
  SELECT *, regexp_replace(regexp_replace(split_part(rtrim(message, chr(32) || chr(9) || chr(13) || chr(10)), chr(10), -1),
           '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]+', '#', 'g') AS signature
  FROM timed WHERE level = 'ERROR' AND message IS NOT NULL
)
SELECT service, signature, count(*) AS occurrences, count(DISTINCT host) AS hosts,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM errors GROUP BY service, signature
