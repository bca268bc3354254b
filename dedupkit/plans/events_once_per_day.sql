SELECT event_id, ts, user_id, event_type, value, props, date_trunc('day', ts) AS day_start FROM events
QUALIFY row_number() OVER (PARTITION BY user_id, event_type, date_trunc('day', ts)
  ORDER BY ts ASC NULLS LAST, event_id ASC, value ASC NULLS LAST, props ASC NULLS LAST) = 1
