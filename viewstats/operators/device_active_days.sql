WITH t AS (SELECT device_id, bucket, count(*) AS n FROM tune_log
  WHERE bucket IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY len(string_split(bucket, '-')), list_reduce(list_prepend(0::BIGINT, list_transform(string_split(bucket, '-'), lambda x: x::BIGINT)), lambda a, x: a * 100 + x), bucket) AS up,
             row_number() OVER (PARTITION BY device_id ORDER BY len(string_split(bucket, '-')) DESC, list_reduce(list_prepend(0::BIGINT, list_transform(string_split(bucket, '-'), lambda x: x::BIGINT)), lambda a, x: a * 100 + x) DESC, bucket DESC) AS down FROM t)
SELECT device_id, count(*) AS active_buckets, sum(n)::BIGINT AS tunes,
       any_value(bucket) FILTER (WHERE up = 1) AS first_bucket, any_value(bucket) FILTER (WHERE down = 1) AS last_bucket
FROM k GROUP BY device_id
