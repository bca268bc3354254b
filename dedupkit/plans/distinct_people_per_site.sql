WITH RECURSIVE ptr AS (
  SELECT account_id, merged_into FROM (
    SELECT * FROM account_versions
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY version DESC NULLS LAST, updated_ts DESC NULLS LAST, change_id DESC) = 1
  ) WHERE merged_into IS NOT NULL AND merged_into <> account_id
),
walk(start, cur, hops, path) AS (
  SELECT account_id, merged_into, 1, [account_id] FROM ptr
  UNION ALL
  SELECT w.start, p.merged_into, w.hops + 1, list_append(w.path, w.cur)
  FROM walk w JOIN ptr p ON p.account_id = w.cur
  WHERE NOT list_contains(w.path, w.cur)
),
ends AS (
  SELECT start AS account_id,
    max(CASE WHEN cur NOT IN (SELECT account_id FROM ptr) THEN cur END) AS survivor_id,
    CAST(max(CASE WHEN cur NOT IN (SELECT account_id FROM ptr) THEN hops END) AS INTEGER) AS hops
  FROM walk GROUP BY start
)
SELECT a.site_id, count(DISTINCT coalesce(e.survivor_id, a.user_id)) AS people, count(DISTINCT a.user_id) AS accounts
FROM user_actions a LEFT JOIN ends e ON e.account_id = a.user_id
WHERE a.user_id IS NOT NULL GROUP BY a.site_id
