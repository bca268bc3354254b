SELECT CAST(first_ts AS DATE) AS day, count(*) AS new_users
FROM (SELECT user_id, min(event_ts) AS first_ts FROM user_actions WHERE user_id IS NOT NULL GROUP BY user_id)
GROUP BY 1
