WITH tuned AS (
  SELECT event_id, device_id, channel_id, CASE WHEN regexp_full_match(event_time, '[0-9]{17}')
       THEN epoch_ms(try_strptime(regexp_replace(event_time, '^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})(\d{3})$', '\1-\2-\3 \4:\5:\6.\7'), '%Y-%m-%d %H:%M:%S.%g')) - 28800000 END AS ms FROM (SELECT * FROM tune_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) = 1)),
matched AS (
  SELECT w.event_id, w.device_id, w.program_id, (SELECT max((t.ms, t.event_id, t.channel_id)) FROM tuned t
    WHERE t.device_id = w.device_id AND t.ms BETWEEN w.start_ms - 7200000 AND w.start_ms AND t.channel_id IS NOT NULL) AS tune
  FROM (SELECT * FROM watch_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) = 1) w)
SELECT event_id, device_id, program_id, tune[3] AS channel_id, tune[2] AS tune_event_id FROM matched
