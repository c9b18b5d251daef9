SELECT 'PurchaseResultByYear' AS report, count(*) AS lines FROM (WITH periods AS (
  SELECT day, split_part(day, '-', 1) AS year, (split_part(day, '-', 1) || '-' || ((split_part(day, '-', 2)::INT - 1) // 3 + 1)::VARCHAR) AS quarter, amount
  FROM (SELECT split_part(purchased_at, ' ', 1) AS day, amount::DECIMAL(38,10) AS amount FROM purchase_log WHERE purchased_at IS NOT NULL))
SELECT row_number() OVER (ORDER BY len(string_split(year, '-')), list_reduce(list_prepend(0::BIGINT, list_transform(string_split(year, '-'), lambda x: x::BIGINT)), lambda a, x: a * 100 + x), year) AS position, year AS label, count(*) AS value
FROM periods GROUP BY year)
UNION ALL
SELECT 'PurchaseResultBySeason' AS report, count(*) AS lines FROM (WITH periods AS (
  SELECT day, split_part(day, '-', 1) AS year, (split_part(day, '-', 1) || '-' || ((split_part(day, '-', 2)::INT - 1) // 3 + 1)::VARCHAR) AS quarter, amount
  FROM (SELECT split_part(purchased_at, ' ', 1) AS day, amount::DECIMAL(38,10) AS amount FROM purchase_log WHERE purchased_at IS NOT NULL))
SELECT row_number() OVER (ORDER BY len(string_split(quarter, '-')), list_reduce(list_prepend(0::BIGINT, list_transform(string_split(quarter, '-'), lambda x: x::BIGINT)), lambda a, x: a * 100 + x), quarter) AS position, quarter AS label, count(*) AS value
FROM periods GROUP BY quarter)
UNION ALL
SELECT 'PurchaseResultByDay' AS report, count(*) AS lines FROM (WITH periods AS (
  SELECT day, split_part(day, '-', 1) AS year, (split_part(day, '-', 1) || '-' || ((split_part(day, '-', 2)::INT - 1) // 3 + 1)::VARCHAR) AS quarter, amount
  FROM (SELECT split_part(purchased_at, ' ', 1) AS day, amount::DECIMAL(38,10) AS amount FROM purchase_log WHERE purchased_at IS NOT NULL))
SELECT row_number() OVER (ORDER BY len(string_split(day, '-')), list_reduce(list_prepend(0::BIGINT, list_transform(string_split(day, '-'), lambda x: x::BIGINT)), lambda a, x: a * 100 + x), day) AS position, day AS label, count(*) AS value
FROM periods GROUP BY day)
UNION ALL
SELECT 'ProgramWatchedResultChannelChange' AS report, count(*) AS lines FROM (SELECT row_number() OVER (ORDER BY bucket::INT, bucket) AS position, bucket::INT AS label,
  (r // nullif(d, 0))::BIGINT AS value
FROM (SELECT bucket, count(*) AS r, count(DISTINCT device_id) AS d FROM watch_log WHERE bucket IS NOT NULL GROUP BY bucket))
UNION ALL
SELECT 'ProgramWatchedResultTime' AS report, count(*) AS lines FROM (SELECT row_number() OVER (ORDER BY bucket::INT, bucket) AS position, bucket::INT AS label,
  (CASE WHEN s >= 0 THEN s // 3600 ELSE -((-s) // 3600) END)::BIGINT AS value
FROM (SELECT bucket, coalesce(sum(CASE WHEN duration_ms >= 0 THEN duration_ms // 1000 ELSE -((-duration_ms) // 1000) END), 0) AS s FROM watch_log WHERE bucket IS NOT NULL GROUP BY bucket))
UNION ALL
SELECT 'ChannelTuneResultChannelWatched' AS report, count(*) AS lines FROM (WITH dim AS (
  SELECT f[1] AS channel_id, arg_max(f[2], line_no) AS channel_name
  FROM (SELECT line_no, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f FROM channel_list)
  GROUP BY 1)
SELECT row_number() OVER (ORDER BY count(*) DESC, channel_id) AS position, channel_name AS label, count(*) AS value
FROM tune_log JOIN dim USING (channel_id) GROUP BY channel_id, channel_name)
UNION ALL
SELECT 'ChannelTuneResultDeviceOnline' AS report, count(*) AS lines FROM (SELECT row_number() OVER (ORDER BY len(string_split(bucket, '-')), list_reduce(list_prepend(0::BIGINT, list_transform(string_split(bucket, '-'), lambda x: x::BIGINT)), lambda a, x: a * 100 + x), bucket) AS position, bucket AS label, count(DISTINCT device_id) AS value
FROM tune_log WHERE bucket IS NOT NULL GROUP BY bucket)
