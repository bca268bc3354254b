SELECT report_id, device_id, seq, reported_ts, received_ts, status, firmware, battery_pct, temperature_c, site_id FROM device_status
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY reported_ts DESC, seq DESC, report_id DESC) = 1
