SELECT product_code, count(*) AS purchase_count, count(DISTINCT device_id) AS devices,
       sum(amount::DECIMAL(38,10))::DOUBLE AS total_amount
FROM purchase_log WHERE product_code IS NOT NULL GROUP BY product_code
