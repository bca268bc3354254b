WITH u AS (SELECT DISTINCT ON (report_id) * FROM device_status ORDER BY report_id),
o AS (
  SELECT device_id, status, reported_ts,
    lead(reported_ts) OVER (PARTITION BY device_id ORDER BY reported_ts, seq, report_id) AS next_ts
  FROM u
)
SELECT device_id, status, sum(epoch_us(next_ts) - epoch_us(reported_ts)) / 1e6 AS seconds, count(*) AS intervals
FROM o WHERE next_ts IS NOT NULL GROUP BY device_id, status
