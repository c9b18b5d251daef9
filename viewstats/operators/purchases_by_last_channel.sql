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
bought AS (
  SELECT event_id, device_id, amount, CASE WHEN regexp_full_match(purchased_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
    THEN epoch_ms(try_strptime(purchased_at, '%Y-%m-%d %H:%M:%S.%g')) - 28800000 END AS ms
  FROM (SELECT * FROM purchase_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) = 1)),
matched AS (
  SELECT b.*, (SELECT max((t.ms, t.event_id, t.channel_id)) FROM tuned t
    WHERE t.device_id = b.device_id AND t.ms <= b.ms AND t.channel_id IS NOT NULL)[3] AS channel_id FROM bought b)
SELECT channel_id, channel_name, count(*) AS purchases, count(DISTINCT device_id) AS devices, sum(amount::DECIMAL(28, 10))::DOUBLE AS total_amount
FROM matched LEFT JOIN channels USING (channel_id) GROUP BY 1, 2
