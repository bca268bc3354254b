WITH ordered AS (
  SELECT *, lag(event_type) OVER w AS prev_type, row_number() OVER w AS pos FROM events
  WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, event_id)
)
SELECT event_id, ts, user_id, event_type, value, props FROM ordered
WHERE pos = 1 OR prev_type IS DISTINCT FROM event_type
