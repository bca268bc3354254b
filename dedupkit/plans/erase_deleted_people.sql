WITH RECURSIVE state AS (
  SELECT account_id, merged_into, is_deleted FROM (
    SELECT account_id, change_id, version, updated_ts, merged_into, is_deleted, 0 AS feed FROM account_snapshot
    UNION ALL SELECT account_id, change_id, version, updated_ts, merged_into, is_deleted, 1 FROM account_versions
  ) QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY version DESC NULLS LAST, updated_ts DESC NULLS LAST, change_id DESC, feed DESC) = 1
),
pointers AS (SELECT account_id, merged_into FROM state WHERE merged_into <> account_id),
walk(account_id, cur, path) AS (
  SELECT account_id, account_id, [account_id] FROM state
  UNION ALL
  SELECT w.account_id, p.merged_into, list_append(w.path, p.merged_into)
  FROM walk w JOIN pointers p ON p.account_id = w.cur WHERE NOT list_contains(w.path, p.merged_into)
),
erased AS (
  SELECT w.account_id FROM walk w JOIN state s ON s.account_id = w.cur
  WHERE s.is_deleted AND w.cur NOT IN (SELECT account_id FROM pointers)
),
their_posts AS (SELECT DISTINCT post_id, user_id AS account_id FROM posts WHERE user_id IN (SELECT account_id FROM erased))
SELECT account_id,
  (SELECT count(*) FROM account_snapshot a WHERE a.account_id = e.account_id) + (SELECT count(*) FROM account_versions a WHERE a.account_id = e.account_id) AS account_rows,
  (SELECT count(*) FROM user_actions a WHERE a.user_id = e.account_id) AS action_rows,
  (SELECT count(*) FROM posts p WHERE p.user_id = e.account_id) AS post_rows,
  (SELECT count(*) FROM post_ratings r JOIN their_posts p ON p.post_id = r.post_id WHERE p.account_id = e.account_id) AS rating_rows
FROM erased e
