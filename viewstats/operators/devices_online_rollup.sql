WITH p AS (
  SELECT DISTINCT bucket AS day, split_part(bucket, '-', 1) AS year,
         split_part(bucket, '-', 1) || '-' || ((split_part(bucket, '-', 2)::INT - 1) // 3 + 1)::VARCHAR AS quarter, device_id
  FROM tune_log WHERE bucket IS NOT NULL AND device_id IS NOT NULL)
SELECT CASE WHEN grouping(day) = 0 THEN 'day' WHEN grouping(quarter) = 0 THEN 'quarter' ELSE 'year' END AS grain,
       coalesce(day, quarter, year) AS period, count(DISTINCT device_id) AS device_count
FROM p GROUP BY GROUPING SETS ((day), (quarter), (year))
