WITH u AS (SELECT DISTINCT ON (change_id) * FROM account_versions ORDER BY change_id)
SELECT account_id, version, count(*) AS changes,
  count(DISTINCT row(email, phone, display_name, country, plan, balance, is_deleted, merged_into)) > 1 AS differing
FROM u WHERE version IS NOT NULL GROUP BY account_id, version HAVING count(*) >= 2
