WITH one AS (
  SELECT *, (epoch_us(received_ts) - epoch_us(event_ts)) / 1e6 AS lateness FROM user_actions
  QUALIFY row_number() OVER (PARTITION BY site_id, action_id ORDER BY received_ts, batch_id) = 1
)
SELECT site_id,
  CASE WHEN lateness < 0 THEN 'early' WHEN lateness < 60 THEN 'under_1m' WHEN lateness < 3600 THEN 'under_1h'
       WHEN lateness < 86400 THEN 'under_1d' ELSE 'over_1d' END AS bucket,
  count(*) AS actions, max(lateness) AS max_lateness_s
FROM one GROUP BY ALL
