SELECT event_id, ts, user_id, event_type, value, props FROM events
QUALIFY row_number() OVER (PARTITION BY user_id, event_type
  ORDER BY ts DESC NULLS LAST, event_id DESC, value DESC NULLS LAST, props DESC NULLS LAST) = 1
