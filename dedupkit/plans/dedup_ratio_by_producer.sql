WITH prod AS (
  SELECT batch_id, producer FROM delivery_batches
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY attempt DESC) = 1
)
SELECT p.producer, CAST(a.received_ts AS DATE) AS day, count(*) AS row_count,
  count(DISTINCT a.action_id) AS distinct_actions,
  1 - count(DISTINCT a.action_id) / count(*) AS duplicate_share
FROM user_actions a LEFT JOIN prod p USING (batch_id)
GROUP BY ALL
