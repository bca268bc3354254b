SELECT site_id, count(DISTINCT user_id) AS distinct_users FROM user_actions GROUP BY site_id
