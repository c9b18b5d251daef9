SELECT bucket, device_id, count(*) AS record_count FROM watch_log WHERE bucket IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2
