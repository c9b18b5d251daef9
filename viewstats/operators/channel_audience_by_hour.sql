WITH channels AS (
WITH dim AS (
  SELECT f[1] AS channel_id, arg_max(f[2], line_no) AS channel_name
  FROM (SELECT line_no, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f FROM channel_list)
  GROUP BY 1)
SELECT channel_id, channel_name FROM dim),
tuned AS (
  SELECT event_id, device_id, channel_id, CASE WHEN regexp_full_match(event_time, '[0-9]{17}')
       THEN epoch_ms(try_strptime(regexp_replace(event_time, '^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})(\d{3})$', '\1-\2-\3 \4:\5:\6.\7'), '%Y-%m-%d %H:%M:%S.%g')) - 28800000 END AS ms
  FROM (SELECT * FROM tune_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) = 1)),
views AS (
  SELECT device_id, channel_id, ms AS a,
    least(ms + 7200000, coalesce(lead(ms) OVER (PARTITION BY device_id ORDER BY ms, event_id), ms + 7200000)) AS b
  FROM tuned WHERE device_id IS NOT NULL AND ms IS NOT NULL),
parts AS (SELECT *, unnest(range(a // 3600000, (b - 1) // 3600000 + 1)) AS h FROM views WHERE a < b),
totals AS (
  SELECT channel_id, ((h + 8) % 24)::INTEGER AS hour, channel_name,
    sum(least(b, (h + 1) * 3600000) - greatest(a, h * 3600000))::BIGINT AS viewing_ms, count(DISTINCT device_id) AS devices
  FROM parts JOIN channels USING (channel_id) GROUP BY ALL)
SELECT *, viewing_ms / sum(viewing_ms) OVER (PARTITION BY hour) AS share FROM totals
