WITH dim AS (
  SELECT f[1] AS channel_id, arg_max(f[2], line_no) AS channel_name
  FROM (SELECT line_no, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f FROM channel_list)
  GROUP BY 1),
c AS (SELECT bucket, channel_id, count(*) AS tune_count FROM tune_log JOIN dim USING (channel_id)
      WHERE bucket IS NOT NULL GROUP BY 1, 2)
SELECT bucket, rank::INT AS rank, channel_id, channel_name, tune_count FROM (
  SELECT c.*, dim.channel_name, row_number() OVER (PARTITION BY bucket ORDER BY tune_count DESC, channel_id) AS rank
  FROM c JOIN dim USING (channel_id)) WHERE rank <= 10
