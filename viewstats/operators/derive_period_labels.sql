SELECT event_id, amount, arrived_at, day,
  CASE WHEN day IS NOT NULL THEN (split_part(day, '-', 1) || '-' || ((split_part(day, '-', 2)::INT - 1) // 3 + 1)::VARCHAR) END AS quarter, split_part(day, '-', 1) AS year
FROM (SELECT *, split_part(purchased_at, ' ', 1) AS day FROM purchase_log)
