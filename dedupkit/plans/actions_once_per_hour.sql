SELECT user_id, lower(trim(action, ' ' || chr(9) || chr(10) || chr(13))) AS action, date_trunc('hour', event_ts) AS hour_start, action_id, event_ts, site_id
FROM user_actions
QUALIFY row_number() OVER (PARTITION BY user_id, lower(trim(action, ' ' || chr(9) || chr(10) || chr(13))), date_trunc('hour', event_ts)
  ORDER BY event_ts, action_id, received_ts, batch_id) = 1
