WITH records AS (
  SELECT device_id, start_ms AS a, start_ms + duration_ms AS b
  FROM (SELECT * FROM watch_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) = 1)
  WHERE device_id IS NOT NULL AND start_ms IS NOT NULL AND duration_ms > 0),
instants AS (
  SELECT s.device_id, s.a, count(*) AS n
  FROM (SELECT DISTINCT device_id, a FROM records) s JOIN records r ON r.device_id = s.device_id AND r.a <= s.a AND s.a < r.b GROUP BY 1, 2),
free AS (
  SELECT device_id, b, greatest(a, coalesce(max(b) OVER (PARTITION BY device_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), a)) AS a FROM records),
covered AS (SELECT device_id, sum(b - a) FILTER (a < b)::BIGINT AS covered_ms FROM free GROUP BY 1),
totals AS (SELECT device_id, count(*) AS records, sum(b - a)::BIGINT AS recorded_ms FROM records GROUP BY 1)
SELECT device_id, records, recorded_ms, covered_ms, max(n) AS most_at_once
FROM totals JOIN covered USING (device_id) JOIN instants USING (device_id) GROUP BY ALL HAVING max(n) > 1
