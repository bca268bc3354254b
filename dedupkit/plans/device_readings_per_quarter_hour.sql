SELECT device_id, to_timestamp(floor(epoch(reported_ts) / 900) * 900) AS bucket_start, report_id, status, battery_pct, temperature_c
FROM device_status
QUALIFY row_number() OVER (PARTITION BY device_id, floor(epoch(reported_ts) / 900) ORDER BY reported_ts, seq, report_id) = 1
