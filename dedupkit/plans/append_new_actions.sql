WITH stored AS (
  SELECT DISTINCT action_id FROM user_actions WHERE received_ts < TIMESTAMPTZ '2026-03-20 00:00:00+00'
), incoming AS (
  SELECT * FROM user_actions WHERE received_ts >= TIMESTAMPTZ '2026-03-20 00:00:00+00'
)
SELECT action_id, batch_id, user_id, site_id, action, page_url, event_ts, received_ts, amount, currency, tags, device FROM incoming WHERE action_id NOT IN (SELECT action_id FROM stored)
QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY received_ts, batch_id) = 1
