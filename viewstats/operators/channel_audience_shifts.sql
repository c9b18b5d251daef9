WITH channels AS (
WITH dim AS (
  SELECT f[1] AS channel_id, arg_max(f[2], line_no) AS channel_name
  FROM (SELECT line_no, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f FROM channel_list)
  GROUP BY 1)
SELECT channel_id, channel_name FROM dim),
timed AS (
  SELECT device_id, channel_id, strftime(make_timestamp((ms + 28800000) * 1000), '%Y-%m-%d') AS day
  FROM (SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{17}')
       THEN epoch_ms(try_strptime(regexp_replace(event_time, '^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})(\d{3})$', '\1-\2-\3 \4:\5:\6.\7'), '%Y-%m-%d %H:%M:%S.%g')) - 28800000 END AS ms FROM tune_log) WHERE ms IS NOT NULL),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS place FROM (SELECT DISTINCT day FROM timed)),
counts AS (SELECT channel_id, day, count(DISTINCT device_id) AS n FROM timed GROUP BY 1, 2),
daily AS (
  SELECT channel_id, channel_name, day, place, coalesce(n, 0)::HUGEINT AS n, (SELECT count(*) FROM days)::HUGEINT AS days
  FROM channels CROSS JOIN days LEFT JOIN counts USING (channel_id, day)),
sums AS (
  SELECT *, (place - 1)::HUGEINT AS k, sum(n) OVER whole AS total, sum(n * n) OVER whole AS squares, sum(n) OVER (whole ORDER BY place) - n AS until
  FROM daily WINDOW whole AS (PARTITION BY channel_id)),
splits AS (SELECT *, (days * until - k * total) ** 2 / (k * (days - k)) AS gain FROM sums WHERE k > 0 AND days * squares > total * total)
SELECT channel_id, channel_name, day AS shift_day, until / k AS mean_before, (total - until) / (days - k) AS mean_after,
  gain / (days * squares - total * total) AS explained
FROM splits QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY gain DESC, place) = 1
