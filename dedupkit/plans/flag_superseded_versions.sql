WITH ranked AS (
  SELECT account_id, change_id, version, updated_ts, email, phone, display_name, country, plan, balance, is_deleted, merged_into, source, row_number() OVER w AS rn, first_value(change_id) OVER w AS survivor_change_id
  FROM account_versions WINDOW w AS (PARTITION BY account_id ORDER BY version DESC NULLS LAST, updated_ts DESC NULLS LAST, change_id DESC)
)
SELECT account_id, change_id, version, updated_ts, email, phone, display_name, country, plan, balance, is_deleted, merged_into, source, rn > 1 AS is_duplicate, survivor_change_id FROM ranked
