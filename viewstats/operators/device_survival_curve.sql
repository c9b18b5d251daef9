WITH days AS (
  SELECT device_id, (ms + 28800000) // 86400000 AS day FROM (
    SELECT device_id, CASE WHEN regexp_full_match(event_time, '[0-9]{17}')
       THEN epoch_ms(try_strptime(regexp_replace(event_time, '^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})(\d{3})$', '\1-\2-\3 \4:\5:\6.\7'), '%Y-%m-%d %H:%M:%S.%g')) - 28800000 END AS ms FROM tune_log UNION ALL SELECT device_id, start_ms FROM watch_log)
  WHERE device_id IS NOT NULL AND ms IS NOT NULL),
devices AS (SELECT max(day) - min(day) AS age, max(day) < (SELECT max(day) FROM days) - 60 AS gone FROM days GROUP BY device_id),
ages AS (SELECT age, count(*) AS n, count(*) FILTER (gone) AS lost FROM devices GROUP BY 1),
curve AS (SELECT age::INTEGER AS age, sum(n) OVER (ORDER BY age DESC)::BIGINT AS at_risk, lost FROM ages)
SELECT age, at_risk, lost, product(1 - lost / at_risk) OVER (ORDER BY age) AS survival FROM curve
