WITH k AS (SELECT * FROM tune_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) = 1),
e AS (SELECT bucket, device_id, channel_id,
             lag(channel_id) OVER (PARTITION BY device_id ORDER BY event_time, event_id) AS prev
      FROM k WHERE event_time IS NOT NULL AND device_id IS NOT NULL AND channel_id IS NOT NULL)
SELECT bucket, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> channel_id) AS switches, count(DISTINCT device_id) AS devices
FROM e WHERE bucket IS NOT NULL GROUP BY bucket
