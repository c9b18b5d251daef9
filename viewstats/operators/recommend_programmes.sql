WITH audience AS (SELECT DISTINCT program_id, device_id FROM watch_log WHERE program_id IS NOT NULL AND device_id IS NOT NULL),
sizes AS (SELECT program_id, count(*) AS n FROM audience GROUP BY 1),
shared AS (
  SELECT a.program_id, b.program_id AS related_id, count(*) AS shared_devices
  FROM audience a JOIN audience b ON a.device_id = b.device_id AND a.program_id <> b.program_id GROUP BY 1, 2),
scored AS (
  SELECT s.*, shared_devices / (a.n + b.n - shared_devices) AS score
  FROM shared s JOIN sizes a ON a.program_id = s.program_id JOIN sizes b ON b.program_id = related_id),
related AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY program_id ORDER BY score DESC, related_id) <= 10),
votes AS (
  SELECT a.device_id, r.related_id AS program_id, count(*) AS votes, sum(r.shared_devices)::BIGINT AS shared_devices
  FROM audience a JOIN related r USING (program_id) GROUP BY 1, 2)
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY votes DESC, shared_devices DESC, program_id)::INTEGER AS rank, program_id, votes, shared_devices
FROM votes ANTI JOIN audience USING (device_id, program_id) QUALIFY rank <= 10
