SELECT event_id, bucket, device_id, duration_ms, CASE WHEN duration_ms >= 0 THEN duration_ms // 1000 ELSE -((-duration_ms) // 1000) END AS seconds FROM watch_log
