SELECT * FROM purchase_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) = 1
