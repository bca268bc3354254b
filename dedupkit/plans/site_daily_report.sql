WITH accepted AS (
  SELECT a.*, s.domain, (a.event_ts AT TIME ZONE s.tz)::DATE AS day, lower(trim(action, ' ' || chr(9) || chr(10) || chr(13))) AS name
  FROM user_actions a JOIN sites s USING (site_id)
  WHERE batch_id IN (SELECT batch_id FROM delivery_batches WHERE status = 'committed') AND coalesce(amount, 0) >= 0
)
SELECT site_id, day, domain, count(DISTINCT action_id) AS actions, count(DISTINCT user_id) AS users,
  count(DISTINCT action_id) FILTER (name = 'purchase') AS purchases, count(DISTINCT user_id) FILTER (name = 'purchase') AS buyers
FROM accepted WHERE name IN ('page_view', 'search', 'add_to_cart', 'purchase', 'login', 'logout', 'share', 'scroll')
GROUP BY site_id, day, domain
