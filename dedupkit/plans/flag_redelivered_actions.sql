SELECT action_id, batch_id, user_id, site_id, action, page_url, event_ts, received_ts, amount, currency, tags, device,
  row_number() OVER w > 1 AS is_redelivery, first_value(batch_id) OVER w AS canonical_batch_id
FROM user_actions
WINDOW w AS (PARTITION BY action_id ORDER BY received_ts, batch_id)
