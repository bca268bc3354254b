WITH ranked AS (
  SELECT batch_id, row_number() OVER (PARTITION BY action_id ORDER BY received_ts, batch_id) > 1 AS resent
  FROM user_actions
)
SELECT batch_id, count(*) AS row_count, CAST(sum(CAST(resent AS BIGINT)) AS BIGINT) AS resent_rows,
  sum(CAST(resent AS BIGINT)) / count(*) AS resent_share
FROM ranked GROUP BY batch_id
