SELECT strftime(make_timestamp((start_ms + 28800000) * 1000), '%Y-%m-%d') AS day, count(*) AS records,
  count(DISTINCT device_id) AS devices, coalesce(sum(CASE WHEN duration_ms >= 0 THEN duration_ms // 1000 ELSE -((-duration_ms) // 1000) END), 0)::BIGINT AS watch_seconds
FROM watch_log WHERE start_ms IS NOT NULL GROUP BY 1
