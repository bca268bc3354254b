WITH acts AS (
  SELECT DISTINCT site_id, user_id, event_ts, lower(trim(action, ' ' || chr(9) || chr(10) || chr(13))) AS name FROM user_actions WHERE user_id IS NOT NULL
),
v AS (SELECT * FROM acts WHERE name = 'page_view'), c AS (SELECT * FROM acts WHERE name = 'add_to_cart'), b AS (SELECT * FROM acts WHERE name = 'purchase'),
carts AS (
  SELECT c.site_id, c.user_id, c.event_ts, max(v.event_ts) AS viewed FROM c
  JOIN v ON v.site_id = c.site_id AND v.user_id = c.user_id AND v.event_ts < c.event_ts AND c.event_ts <= v.event_ts + INTERVAL 24 HOURS
  GROUP BY ALL
),
reached AS (
  SELECT site_id, user_id, 1 AS step FROM v
  UNION SELECT site_id, user_id, 2 FROM carts
  UNION SELECT b.site_id, b.user_id, 3 FROM b
    JOIN carts ON carts.site_id = b.site_id AND carts.user_id = b.user_id AND carts.event_ts < b.event_ts AND b.event_ts <= carts.viewed + INTERVAL 24 HOURS
)
SELECT s.site_id, s.step, count(r.user_id) AS users
FROM (SELECT site_id, unnest([1, 2, 3])::INT AS step FROM (SELECT DISTINCT site_id FROM acts)) s
LEFT JOIN reached r ON r.site_id = s.site_id AND r.step = s.step GROUP BY s.site_id, s.step
