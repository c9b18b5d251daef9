WITH dim AS (
  SELECT f[1] AS channel_id, arg_max(f[2], line_no) AS channel_name
  FROM (SELECT line_no, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f FROM channel_list)
  GROUP BY 1),
c AS (SELECT split_part(bucket, '-', 1) || '-' || ((split_part(bucket, '-', 2)::INT - 1) // 3 + 1)::VARCHAR AS quarter,
             channel_id, count(*) AS tune_count
      FROM tune_log WHERE bucket IS NOT NULL AND channel_id IS NOT NULL GROUP BY 1, 2)
SELECT quarter, (row_number() OVER (PARTITION BY quarter ORDER BY tune_count DESC, channel_id))::INT AS rank,
       channel_id, channel_name, tune_count
FROM c JOIN dim USING (channel_id)
