WITH timed AS (
  SELECT device_id, CASE WHEN regexp_full_match(event_time, '[0-9]{17}')
       THEN epoch_ms(try_strptime(regexp_replace(event_time, '^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})(\d{3})$', '\1-\2-\3 \4:\5:\6.\7'), '%Y-%m-%d %H:%M:%S.%g')) - 28800000 END AS ms FROM tune_log),
marked AS (
  SELECT device_id, ms, CASE WHEN ms - lag(ms) OVER (PARTITION BY device_id ORDER BY ms) <= 7200000 THEN 0 ELSE 1 END AS opens
  FROM (SELECT DISTINCT * FROM timed WHERE device_id IS NOT NULL AND ms IS NOT NULL)),
numbered AS (SELECT device_id, ms, sum(opens) OVER (PARTITION BY device_id ORDER BY ms) AS nth FROM marked),
sessions AS (SELECT device_id, min(ms) AS start, max(ms) - min(ms) AS length FROM numbered GROUP BY device_id, nth)
SELECT device_id, strftime(make_timestamp((start + 28800000) * 1000), '%Y-%m-%d') AS day,
  count(*) AS sessions, sum(length)::BIGINT AS total_ms, max(length) AS longest_ms
FROM sessions GROUP BY 1, 2
