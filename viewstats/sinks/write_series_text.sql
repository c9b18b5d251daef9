SELECT position AS line_no, label || ',' || coalesce(value::VARCHAR, 'null') AS line FROM (WITH periods AS (
  SELECT day, split_part(day, '-', 1) AS year, (split_part(day, '-', 1) || '-' || ((split_part(day, '-', 2)::INT - 1) // 3 + 1)::VARCHAR) AS quarter, amount
  FROM (SELECT split_part(purchased_at, ' ', 1) AS day, amount::DECIMAL(38,10) AS amount FROM purchase_log WHERE purchased_at IS NOT NULL))
SELECT row_number() OVER (ORDER BY len(string_split(year, '-')), list_reduce(list_prepend(0::BIGINT, list_transform(string_split(year, '-'), lambda x: x::BIGINT)), lambda a, x: a * 100 + x), year) AS position, year AS label, count(*) AS value
FROM periods GROUP BY year)
