SELECT action_id, batch_id, user_id, site_id, action, page_url, event_ts, received_ts, amount, currency, tags, device FROM user_actions
QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY received_ts, batch_id) = 1
