SELECT bucket, count(*) AS record_count, count(DISTINCT device_id) AS device_count FROM watch_log WHERE bucket IS NOT NULL GROUP BY bucket
