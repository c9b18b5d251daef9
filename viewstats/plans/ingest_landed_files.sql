WITH classified AS (
  SELECT file_name, line_no, arrived_at, log_name, line, f,
    CASE WHEN len(f) < CASE log_name WHEN 'tune' THEN 5 WHEN 'watch' THEN 6 WHEN 'purchase' THEN 12 END THEN 'too_few_fields'
         WHEN log_name = 'watch' AND (CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END) IS NULL THEN 'bad_number'
         WHEN log_name = 'purchase' AND (CASE WHEN regexp_full_match(f[6], '[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*') THEN TRY_CAST(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'bad_number' END AS reason
  FROM (SELECT *, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM log_lines)),
first AS (SELECT file_name, min(arrived_at) AS arrived_at FROM log_lines GROUP BY file_name)
SELECT log_name, count(DISTINCT file_name) AS files, count(*) FILTER (WHERE reason IS NULL) AS rows,
       count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined
FROM classified SEMI JOIN first USING (file_name, arrived_at) GROUP BY log_name
