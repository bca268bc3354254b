WITH v AS (
  SELECT action_id, user_id, count(*) AS n FROM user_actions
  GROUP BY action_id, user_id, site_id, action, page_url, event_ts, amount, currency, tags, device
)
SELECT action_id, sum(n)::BIGINT AS copies, count(*) AS variants, count(DISTINCT user_id) AS users
FROM v GROUP BY action_id HAVING count(*) > 1
