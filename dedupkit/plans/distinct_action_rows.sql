SELECT DISTINCT action_id, batch_id, user_id, site_id, action, page_url, event_ts, received_ts, amount, currency, tags, device FROM user_actions
