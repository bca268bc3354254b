SELECT action_id, count(*) AS copies, count(DISTINCT batch_id) AS batches,
  min(received_ts) AS first_received, max(received_ts) AS last_received
FROM user_actions GROUP BY action_id HAVING count(*) > 1
