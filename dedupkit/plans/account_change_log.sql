WITH u AS (SELECT DISTINCT ON (change_id) * FROM account_versions ORDER BY change_id),
seq AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY version ASC NULLS FIRST, updated_ts, change_id) AS pos FROM u
),
pairs AS (
  SELECT c.account_id, c.change_id, c.version, c.updated_ts, p.change_id AS prev_id,
    list_filter([
    CASE WHEN p.email IS DISTINCT FROM c.email THEN 'email' END,
    CASE WHEN p.phone IS DISTINCT FROM c.phone THEN 'phone' END,
    CASE WHEN p.display_name IS DISTINCT FROM c.display_name THEN 'display_name' END,
    CASE WHEN p.country IS DISTINCT FROM c.country THEN 'country' END,
    CASE WHEN p.plan IS DISTINCT FROM c.plan THEN 'plan' END,
    CASE WHEN p.balance IS DISTINCT FROM c.balance THEN 'balance' END,
    CASE WHEN p.is_deleted IS DISTINCT FROM c.is_deleted THEN 'is_deleted' END
    ], lambda x: x IS NOT NULL) AS diff
  FROM seq c LEFT JOIN seq p ON p.account_id = c.account_id AND p.pos = c.pos - 1
)
SELECT account_id, change_id, version, updated_ts,
  CASE WHEN prev_id IS NULL THEN ['email', 'phone', 'display_name', 'country', 'plan', 'balance', 'is_deleted'] ELSE diff END AS changed_fields
FROM pairs WHERE prev_id IS NULL OR len(diff) > 0
