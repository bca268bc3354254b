SELECT CAST(grouping(site_id, day) AS INTEGER) AS level, site_id, day, count(DISTINCT user_id) AS distinct_users
FROM (SELECT site_id, CAST(event_ts AS DATE) AS day, user_id FROM user_actions)
GROUP BY ROLLUP (site_id, day)
