WITH events AS (
  SELECT 'tune' AS log, device_id, CASE WHEN regexp_full_match(event_time, '[0-9]{17}')
       THEN epoch_ms(try_strptime(regexp_replace(event_time, '^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})(\d{3})$', '\1-\2-\3 \4:\5:\6.\7'), '%Y-%m-%d %H:%M:%S.%g')) - 28800000 END AS a, 0 AS length FROM (SELECT * FROM tune_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) = 1)
  UNION ALL SELECT 'watch', device_id, start_ms, greatest(coalesce(duration_ms, 0), 0) FROM (SELECT * FROM watch_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) = 1)
  UNION ALL SELECT 'purchase', device_id, CASE WHEN regexp_full_match(purchased_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
    THEN epoch_ms(try_strptime(purchased_at, '%Y-%m-%d %H:%M:%S.%g')) - 28800000 END, 0 FROM (SELECT * FROM purchase_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) = 1)),
marked AS (
  SELECT *, a + length AS b, CASE WHEN a - max(a + length) OVER (PARTITION BY device_id ORDER BY a, length ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <= 7200000
    THEN 0 ELSE 1 END AS opens
  FROM events WHERE device_id IS NOT NULL AND a IS NOT NULL),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY a, length ROWS UNBOUNDED PRECEDING) AS nth FROM marked)
SELECT device_id, min(a) AS started_ms, max(b) AS ended_ms, count(*) FILTER (log = 'tune') AS tunes,
  count(*) FILTER (log = 'watch') AS viewings, count(*) FILTER (log = 'purchase') AS purchases
FROM numbered GROUP BY device_id, nth
