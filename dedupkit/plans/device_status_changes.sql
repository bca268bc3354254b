WITH u AS (SELECT DISTINCT ON (report_id) * FROM device_status ORDER BY report_id),
o AS (
  SELECT device_id, report_id, reported_ts, status,
    lag(status) OVER w AS previous_status, row_number() OVER w AS pos
  FROM u WINDOW w AS (PARTITION BY device_id ORDER BY reported_ts, seq, report_id)
)
SELECT device_id, report_id, reported_ts, status, previous_status FROM o
WHERE pos = 1 OR previous_status IS DISTINCT FROM status
