SELECT channel_id, count(*) AS tune_count FROM tune_log WHERE channel_id IS NOT NULL GROUP BY channel_id
