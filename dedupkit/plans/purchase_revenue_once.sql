WITH one AS (
  SELECT * FROM user_actions
  QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY received_ts, batch_id) = 1
)
SELECT site_id, CAST(event_ts AS DATE) AS day, currency, count(*) AS purchases,
  CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM one WHERE lower(trim(action, ' ' || chr(9) || chr(10) || chr(13))) = 'purchase' GROUP BY ALL
