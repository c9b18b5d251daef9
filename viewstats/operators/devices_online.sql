SELECT bucket, count(DISTINCT device_id) AS device_count FROM tune_log WHERE bucket IS NOT NULL GROUP BY bucket
