SELECT action_id, batch_id, user_id, site_id, action, page_url, event_ts, received_ts, amount, currency, tags, device, reason FROM (
  SELECT *, CASE
    WHEN site_id NOT IN (SELECT site_id FROM sites) THEN 'unknown_site'
    WHEN lower(trim(action, ' ' || chr(9) || chr(10) || chr(13))) NOT IN ('page_view', 'search', 'add_to_cart', 'purchase', 'login', 'logout', 'share', 'scroll') THEN 'unknown_action'
    WHEN amount < 0 THEN 'negative_amount' END AS reason
  FROM user_actions
) WHERE reason IS NOT NULL
