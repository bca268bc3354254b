SELECT action_id, batch_id, user_id, site_id, lower(trim(action, ' ' || chr(9) || chr(10) || chr(13))) AS action, page_url, event_ts, received_ts, amount, currency, tags, device
FROM user_actions
QUALIFY row_number() OVER (PARTITION BY user_id, lower(trim(action, ' ' || chr(9) || chr(10) || chr(13)))
  ORDER BY event_ts DESC, action_id DESC, received_ts ASC, batch_id ASC) = 1
