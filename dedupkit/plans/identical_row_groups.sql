SELECT action_id, batch_id, user_id, site_id, action, page_url, event_ts, received_ts, amount, currency, tags, device, count(*) AS copies FROM user_actions GROUP BY ALL HAVING count(*) > 1
