WITH first_copies AS (
  SELECT * FROM user_actions
  QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY received_ts, batch_id, user_id NULLS LAST, event_ts NULLS LAST, action NULLS LAST, currency NULLS LAST, amount NULLS LAST) = 1
),
changes AS (
  SELECT * FROM (
    SELECT account_id, change_id, version, updated_ts, plan, 1 AS feed FROM account_versions
    UNION ALL SELECT account_id, change_id, version, updated_ts, plan, 0 FROM account_snapshot
  ) QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY feed DESC) = 1
),
purchases AS (
  SELECT row_number() OVER () AS id, * FROM first_copies WHERE lower(trim(action, ' ' || chr(9) || chr(10) || chr(13))) = 'purchase'
),
plans AS (
  SELECT id, c.plan FROM purchases p JOIN changes c ON c.account_id = p.user_id AND c.updated_ts <= p.event_ts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY c.version DESC NULLS LAST, c.updated_ts DESC, c.change_id DESC) = 1
)
SELECT plan, currency, count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(amount)::DECIMAL(38,2) AS revenue
FROM purchases LEFT JOIN plans USING (id) GROUP BY plan, currency
