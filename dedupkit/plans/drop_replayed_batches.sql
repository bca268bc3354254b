WITH content AS (
  SELECT batch_id, list_sort(list(md5(CAST(row(action_id, user_id, site_id, action, page_url, event_ts, amount, currency, tags, device) AS VARCHAR)))) AS bag
  FROM user_actions GROUP BY batch_id
), keep AS (SELECT min(batch_id) AS batch_id FROM content GROUP BY bag)
SELECT action_id, batch_id, user_id, site_id, action, page_url, event_ts, received_ts, amount, currency, tags, device FROM user_actions WHERE batch_id IN (SELECT batch_id FROM keep)
