SELECT bucket, coalesce(sum(CASE WHEN duration_ms >= 0 THEN duration_ms // 1000 ELSE -((-duration_ms) // 1000) END), 0)::BIGINT AS watch_seconds FROM watch_log WHERE bucket IS NOT NULL GROUP BY bucket
