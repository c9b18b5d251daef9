SELECT 'tune' AS log_name, (SELECT count(*) FROM tune_log) AS rows, (SELECT count(DISTINCT event_id) FROM tune_log) AS events,
  (SELECT count(*) FROM (SELECT event_id FROM tune_log GROUP BY 1 HAVING count(*) > 1)) AS repeated_events,
  (SELECT count(*) FROM tune_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tune_log)) AS exact_copies
UNION ALL
SELECT 'watch', (SELECT count(*) FROM watch_log), (SELECT count(DISTINCT event_id) FROM watch_log),
  (SELECT count(*) FROM (SELECT event_id FROM watch_log GROUP BY 1 HAVING count(*) > 1)),
  (SELECT count(*) FROM watch_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM watch_log))
UNION ALL
SELECT 'purchase', (SELECT count(*) FROM purchase_log), (SELECT count(DISTINCT event_id) FROM purchase_log),
  (SELECT count(*) FROM (SELECT event_id FROM purchase_log GROUP BY 1 HAVING count(*) > 1)),
  (SELECT count(*) FROM purchase_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_log))
