SELECT DISTINCT bucket, device_id FROM tune_log WHERE bucket IS NOT NULL AND device_id IS NOT NULL
