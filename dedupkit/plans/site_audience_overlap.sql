WITH audience AS (SELECT DISTINCT site_id, user_id FROM user_actions WHERE user_id IS NOT NULL),
sizes AS (SELECT site_id, count(*) AS users FROM audience GROUP BY site_id),
shared AS (
  SELECT a.site_id AS site_a, b.site_id AS site_b, count(*) AS shared_users
  FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.site_id < b.site_id GROUP BY ALL
)
SELECT site_a, site_b, shared_users, shared_users / (x.users + y.users - shared_users) AS similarity
FROM shared JOIN sizes x ON x.site_id = site_a JOIN sizes y ON y.site_id = site_b
