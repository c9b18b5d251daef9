SELECT row_number() OVER (ORDER BY bucket::INT, bucket) AS position, bucket::INT AS label,
  (r // nullif(d, 0))::BIGINT AS value
FROM (SELECT bucket, count(*) AS r, count(DISTINCT device_id) AS d FROM watch_log WHERE bucket IS NOT NULL GROUP BY bucket)
