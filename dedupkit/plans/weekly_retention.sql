WITH active AS (
  SELECT DISTINCT site_id, CAST(date_trunc('week', CAST(event_ts AS DATE)) AS DATE) AS week_start, user_id
  FROM user_actions WHERE user_id IS NOT NULL
)
SELECT a.site_id, a.week_start, count(*) AS active_users, count(b.user_id) AS retained_users
FROM active a LEFT JOIN active b
  ON a.site_id = b.site_id AND a.user_id = b.user_id AND b.week_start = a.week_start + INTERVAL 7 DAY
GROUP BY a.site_id, a.week_start
