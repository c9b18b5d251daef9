SELECT row_number() OVER (ORDER BY len(string_split(bucket, '-')), list_reduce(list_prepend(0::BIGINT, list_transform(string_split(bucket, '-'), lambda x: x::BIGINT)), lambda a, x: a * 100 + x), bucket) AS position, bucket AS label
FROM (SELECT DISTINCT bucket FROM tune_log WHERE bucket IS NOT NULL)
