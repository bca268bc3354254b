WITH marked AS (
  SELECT *, coalesce(event_ts - lag(event_ts) OVER (PARTITION BY site_id, user_id ORDER BY event_ts) > INTERVAL 30 MINUTES, true) AS starts
  FROM user_actions WHERE user_id IS NOT NULL
),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY site_id, user_id ORDER BY event_ts, starts DESC ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT site_id, user_id, min(event_ts) AS visit_start, max(event_ts) AS visit_end,
  count(DISTINCT action_id) AS actions, count(DISTINCT split_part(page_url, '?', 1)) AS pages
FROM numbered GROUP BY site_id, user_id, visit
