WITH times AS (
  SELECT device_id, CASE WHEN regexp_full_match(event_time, '[0-9]{17}')
       THEN epoch_ms(try_strptime(regexp_replace(event_time, '^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})(\d{3})$', '\1-\2-\3 \4:\5:\6.\7'), '%Y-%m-%d %H:%M:%S.%g')) - 28800000 END AS ms FROM tune_log
  UNION ALL SELECT device_id, start_ms FROM watch_log),
active AS (
  SELECT DISTINCT device_id, strftime(make_timestamp((ms + 28800000) * 1000), '%Y-%m') AS month
  FROM times WHERE device_id IS NOT NULL AND ms IS NOT NULL),
cohorts AS (SELECT device_id, min(month) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_devices FROM cohorts GROUP BY 1)
SELECT cohort, month, cohort_devices, count(*) AS active_devices
FROM active JOIN cohorts USING (device_id) JOIN sizes USING (cohort) GROUP BY 1, 2, 3
