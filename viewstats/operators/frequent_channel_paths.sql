WITH RECURSIVE tuned AS (
  SELECT event_id, device_id, channel_id, CASE WHEN regexp_full_match(event_time, '[0-9]{17}')
       THEN epoch_ms(try_strptime(regexp_replace(event_time, '^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})(\d{3})$', '\1-\2-\3 \4:\5:\6.\7'), '%Y-%m-%d %H:%M:%S.%g')) - 28800000 END AS ms
  FROM (SELECT * FROM tune_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) = 1)),
runs AS (
  SELECT device_id, channel_id, ms, event_id FROM tuned WHERE device_id IS NOT NULL AND channel_id IS NOT NULL AND ms IS NOT NULL
  QUALIFY lag(channel_id) OVER (PARTITION BY device_id ORDER BY ms, event_id) IS DISTINCT FROM channel_id),
steps AS (SELECT device_id, channel_id, row_number() OVER (PARTITION BY device_id ORDER BY ms, event_id) AS place FROM runs),
needed AS (SELECT greatest(2, ceil(count(DISTINCT device_id) / 20)) AS n FROM steps),
grown AS (
  SELECT device_id, place, [channel_id] AS path, 1 AS devices FROM steps
  UNION ALL
  SELECT device_id, place, path, devices FROM (
    SELECT device_id, place, path, (SELECT n FROM needed) AS n, count(DISTINCT device_id) OVER (PARTITION BY path) AS devices FROM (
      SELECT g.device_id, g.place, list_append(g.path, s.channel_id) AS path
      FROM grown g JOIN steps s ON s.device_id = g.device_id AND s.place = g.place + len(g.path))) WHERE devices >= n)
SELECT DISTINCT path, devices FROM grown WHERE len(path) > 1
