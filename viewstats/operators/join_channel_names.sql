WITH dim AS (
  SELECT f[1] AS channel_id, arg_max(f[2], line_no) AS channel_name
  FROM (SELECT line_no, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f FROM channel_list)
  GROUP BY 1)
SELECT channel_id, channel_name, count(*) AS tune_count FROM tune_log JOIN dim USING (channel_id) GROUP BY channel_id, channel_name
