SELECT substr(event_time, 1, 10) AS hour, channel_id, count(*) AS tune_count
FROM tune_log WHERE event_time IS NOT NULL AND channel_id IS NOT NULL GROUP BY 1, 2
