WITH periods AS (
  SELECT day, split_part(day, '-', 1) AS year, (split_part(day, '-', 1) || '-' || ((split_part(day, '-', 2)::INT - 1) // 3 + 1)::VARCHAR) AS quarter, amount
  FROM (SELECT split_part(purchased_at, ' ', 1) AS day, amount::DECIMAL(38,10) AS amount FROM purchase_log WHERE purchased_at IS NOT NULL))
SELECT day, count(*) AS purchase_count, sum(amount)::DOUBLE AS total_amount FROM periods GROUP BY day
