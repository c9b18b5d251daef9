SELECT rank::INT AS rank, device_id, records, watch_seconds FROM (
  SELECT *, row_number() OVER (ORDER BY watch_seconds DESC, device_id) AS rank FROM (
    SELECT device_id, count(*) AS records, coalesce(sum(CASE WHEN duration_ms >= 0 THEN duration_ms // 1000 ELSE -((-duration_ms) // 1000) END), 0)::BIGINT AS watch_seconds FROM watch_log WHERE device_id IS NOT NULL GROUP BY device_id))
WHERE rank <= 100
