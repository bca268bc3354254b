WITH seen AS (SELECT DISTINCT site_id, user_id, (event_ts AT TIME ZONE 'UTC')::DATE AS day FROM user_actions WHERE user_id IS NOT NULL),
days AS (SELECT site_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM seen GROUP BY site_id)
SELECT d.site_id, d.day, count(DISTINCT user_id) FILTER (s.day = d.day) AS daily_users,
  count(DISTINCT user_id) FILTER (s.day > d.day - 7) AS weekly_users, count(DISTINCT user_id) AS monthly_users
FROM days d LEFT JOIN seen s ON s.site_id = d.site_id AND s.day BETWEEN d.day - 27 AND d.day
GROUP BY d.site_id, d.day
