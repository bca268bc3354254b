SELECT user_id, action_id, site_id, action, page_url, event_ts FROM user_actions WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts, action_id, received_ts, batch_id) = 1
