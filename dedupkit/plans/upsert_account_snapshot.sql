WITH both_sides AS (
  SELECT account_id, change_id, version, updated_ts, email, phone, display_name, country, plan, balance, is_deleted, merged_into, CAST(NULL AS VARCHAR) AS source, 0 AS from_feed FROM account_snapshot
  UNION ALL
  SELECT account_id, change_id, version, updated_ts, email, phone, display_name, country, plan, balance, is_deleted, merged_into, source, 1 AS from_feed FROM account_versions
)
SELECT account_id, change_id, version, updated_ts, email, phone, display_name, country, plan, balance, is_deleted, merged_into, source FROM both_sides
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY version DESC NULLS LAST, updated_ts DESC NULLS LAST, change_id DESC, from_feed DESC) = 1
