WITH records AS (
  SELECT device_id, start_ms AS a, start_ms + duration_ms AS b FROM watch_log
  WHERE start_ms IS NOT NULL AND device_id IS NOT NULL AND duration_ms > 0),
views AS (
  SELECT device_id, day, greatest(a, day * 86400000 - 28800000) AS a, least(b, (day + 1) * 86400000 - 28800000) AS b
  FROM (SELECT *, unnest(range((a + 28800000) // 86400000, (b - 1 + 28800000) // 86400000 + 1)) AS day FROM records)),
counts AS (
  SELECT s.day, s.a AS ms, count(DISTINCT v.device_id) AS devices
  FROM (SELECT DISTINCT day, a FROM views) s JOIN views v ON v.day = s.day AND v.a <= s.a AND s.a < v.b GROUP BY 1, 2)
SELECT strftime(make_timestamp(day * 86400000000), '%Y-%m-%d') AS day, devices AS peak_devices, ms AS peak_ms
FROM counts QUALIFY row_number() OVER (PARTITION BY counts.day ORDER BY devices DESC, ms) = 1
