SELECT coalesce(to_json(list({'label': label, 'value': value} ORDER BY position))::VARCHAR, '[]') AS json FROM (SELECT row_number() OVER (ORDER BY bucket::INT, bucket) AS position, bucket::INT AS label,
  (CASE WHEN s >= 0 THEN s // 3600 ELSE -((-s) // 3600) END)::BIGINT AS value
FROM (SELECT bucket, coalesce(sum(CASE WHEN duration_ms >= 0 THEN duration_ms // 1000 ELSE -((-duration_ms) // 1000) END), 0) AS s FROM watch_log WHERE bucket IS NOT NULL GROUP BY bucket))
