WITH events AS (SELECT * FROM purchase_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) = 1),
purchases AS (
  SELECT amount, upper(trim(currency)) AS currency,
    CASE WHEN regexp_full_match(split_part(purchased_at, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN TRY_CAST(split_part(purchased_at, ' ', 1) AS DATE) END AS day
  FROM events WHERE amount IS NOT NULL),
quotes AS (
  SELECT upper(trim(currency)) AS currency, CAST(rate_day AS DATE) AS day, arg_max(cny_per_unit, quote_id) AS rate
  FROM currency_rates GROUP BY 1, 2),
priced AS (
  SELECT p.day, p.amount, CASE WHEN p.currency = 'CNY' THEN 1 ELSE q.rate END AS rate
  FROM purchases p ASOF LEFT JOIN quotes q ON p.currency = q.currency AND p.day >= q.day WHERE p.day IS NOT NULL)
SELECT strftime(day, '%Y-%m-%d') AS day, count(rate) AS purchases, coalesce(sum(amount * rate), 0) AS revenue_cny,
  count(*) - count(rate) AS unconverted
FROM priced GROUP BY 1
