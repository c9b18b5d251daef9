SELECT event_id, purchased_at,
  CASE WHEN regexp_full_match(purchased_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
       THEN epoch_ms(try_strptime(purchased_at, '%Y-%m-%d %H:%M:%S.%g')) - 28800000 END AS epoch_ms
FROM purchase_log
