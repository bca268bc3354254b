WITH u AS (SELECT DISTINCT account_id, change_id, version, updated_ts, email, phone, display_name, country, plan, balance, is_deleted, merged_into, source FROM account_versions), ranked AS (
  SELECT account_id, change_id, version, updated_ts, email, phone, display_name, country, plan, balance, is_deleted, merged_into, source, CAST(row_number() OVER (PARTITION BY account_id ORDER BY version DESC NULLS LAST, updated_ts DESC NULLS LAST, change_id DESC) AS INTEGER) AS rank FROM u
)
SELECT * FROM ranked WHERE rank <= 3
