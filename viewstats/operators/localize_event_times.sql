SELECT event_id, start_ms,
  strftime(make_timestamp((start_ms + 28800000) * 1000), '%Y-%m-%d %H:%M:%S.%g') AS local_time,
  strftime(make_timestamp((start_ms + 28800000) * 1000), '%Y%m%d%H%M%S%g') AS compact_time
FROM watch_log
