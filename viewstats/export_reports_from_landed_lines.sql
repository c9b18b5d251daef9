WITH classified AS (
  SELECT file_name, line_no, arrived_at, log_name, line, f,
    CASE WHEN len(f) < CASE log_name WHEN 'tune' THEN 5 WHEN 'watch' THEN 6 WHEN 'purchase' THEN 12 END THEN 'too_few_fields'
         WHEN log_name = 'watch' AND (CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END) IS NULL THEN 'bad_number'
         WHEN log_name = 'purchase' AND (CASE WHEN regexp_full_match(f[6], '[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*') THEN TRY_CAST(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'bad_number' END AS reason
  FROM (SELECT *, CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM log_lines)),
first AS (SELECT file_name, min(arrived_at) AS arrived_at FROM log_lines GROUP BY file_name),
good AS (
  SELECT log_name, f, split_part(f[12], ' ', 1) AS day FROM classified SEMI JOIN first USING (file_name, arrived_at)
  WHERE reason IS NULL),
usable AS (
  SELECT * FROM good WHERE
    (log_name = 'tune' AND list_bool_and(list_transform(string_split(f[2], '-'), lambda p: TRY_CAST(p AS BIGINT) IS NOT NULL AND regexp_full_match(p, '[+-]?[0-9]+'))))
    OR (log_name = 'watch' AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL)),
purchases AS (SELECT day, split_part(day, '-', 1) AS year, split_part(day, '-', 2) AS month,
                     regexp_full_match(year, '[+-]?[0-9]+') AND TRY_CAST(year AS BIGINT) IS NOT NULL AS year_ok,
                     regexp_full_match(month, '[+-]?[0-9]+') AND TRY_CAST(month AS INTEGER) IS NOT NULL AS month_ok,
                     list_bool_and(list_transform(string_split(day, '-'), lambda p: TRY_CAST(p AS BIGINT) IS NOT NULL AND regexp_full_match(p, '[+-]?[0-9]+'))) AS day_ok
              FROM good WHERE log_name = 'purchase'),
dim AS (
  SELECT f[1] AS channel_id, arg_max(f[2], line_no) AS channel_name
  FROM (SELECT line_no, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f FROM channel_list)
  GROUP BY 1)
SELECT 'PurchaseResultByYear' AS report, count(DISTINCT year) AS lines FROM purchases WHERE year_ok
UNION ALL SELECT 'PurchaseResultBySeason', count(DISTINCT year || '-' || ((TRY_CAST(month AS INTEGER) - 1) // 3 + 1)::VARCHAR) FROM purchases WHERE year_ok AND month_ok
UNION ALL SELECT 'PurchaseResultByDay', count(DISTINCT day) FROM purchases WHERE day_ok
UNION ALL SELECT 'ProgramWatchedResultChannelChange', count(DISTINCT f[2]) FROM usable WHERE log_name = 'watch'
UNION ALL SELECT 'ProgramWatchedResultTime', count(DISTINCT f[2]) FROM usable WHERE log_name = 'watch'
UNION ALL SELECT 'ChannelTuneResultChannelWatched', count(DISTINCT f[5]) FROM good WHERE log_name = 'tune' AND f[5] IN (SELECT channel_id FROM dim)
UNION ALL SELECT 'ChannelTuneResultDeviceOnline', count(DISTINCT f[2]) FROM usable WHERE log_name = 'tune'
