WITH new AS (
  SELECT * FROM (
    SELECT account_id, change_id, version, updated_ts, email, phone, display_name, country, plan, balance, is_deleted, merged_into, 0 AS from_feed FROM account_snapshot
    UNION ALL SELECT account_id, change_id, version, updated_ts, email, phone, display_name, country, plan, balance, is_deleted, merged_into, 1 FROM account_versions
  ) QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY version DESC NULLS LAST, updated_ts DESC NULLS LAST, change_id DESC, from_feed DESC) = 1
)
SELECT n.account_id,
  CASE WHEN o.account_id IS NULL THEN 'added'
       WHEN coalesce(n.is_deleted, false) AND NOT coalesce(o.is_deleted, false) THEN 'deleted'
       WHEN coalesce(o.is_deleted, false) AND NOT coalesce(n.is_deleted, false) THEN 'revived'
       ELSE 'changed' END AS kind,
  o.version AS old_version, n.version AS new_version, o.change_id AS old_change_id, n.change_id AS new_change_id
FROM new n LEFT JOIN account_snapshot o USING (account_id)
WHERE o.account_id IS NULL OR o.change_id <> n.change_id
