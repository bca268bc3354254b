WITH one AS (
  SELECT * FROM user_actions WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, action_id ORDER BY received_ts, batch_id) = 1
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, action_id DESC) AS INTEGER) AS rank FROM one
)
SELECT user_id, rank, action_id, action, site_id, event_ts FROM ranked WHERE rank <= 3
