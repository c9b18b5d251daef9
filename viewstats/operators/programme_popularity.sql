SELECT program_id, count(*) AS records, count(DISTINCT device_id) AS devices,
       coalesce(sum(CASE WHEN duration_ms >= 0 THEN duration_ms // 1000 ELSE -((-duration_ms) // 1000) END), 0)::BIGINT AS watch_seconds,
       (coalesce(sum(CASE WHEN duration_ms >= 0 THEN duration_ms // 1000 ELSE -((-duration_ms) // 1000) END), 0) // 3600)::BIGINT AS watch_hours
FROM watch_log WHERE program_id IS NOT NULL GROUP BY program_id
