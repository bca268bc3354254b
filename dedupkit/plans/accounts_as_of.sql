SELECT account_id, change_id, version, updated_ts, email, phone, display_name, country, plan, balance, is_deleted, merged_into FROM (
  SELECT account_id, change_id, version, updated_ts, email, phone, display_name, country, plan, balance, is_deleted, merged_into, 0 AS from_feed FROM account_snapshot WHERE updated_ts < TIMESTAMPTZ '2026-03-20 00:00:00+00'
  UNION ALL
  SELECT account_id, change_id, version, updated_ts, email, phone, display_name, country, plan, balance, is_deleted, merged_into, 1 FROM account_versions WHERE updated_ts < TIMESTAMPTZ '2026-03-20 00:00:00+00'
)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY version DESC NULLS LAST, updated_ts DESC NULLS LAST, change_id DESC, from_feed DESC) = 1
   AND NOT coalesce(is_deleted, false)
