WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY version DESC NULLS LAST, updated_ts DESC, change_id DESC) AS rn
  FROM account_versions
)
SELECT account_id,
  arg_min(email, rn) FILTER (WHERE email IS NOT NULL) AS email,
  arg_min(phone, rn) FILTER (WHERE phone IS NOT NULL) AS phone,
  arg_min(display_name, rn) FILTER (WHERE display_name IS NOT NULL) AS display_name,
  arg_min(country, rn) FILTER (WHERE country IS NOT NULL) AS country,
  arg_min(plan, rn) FILTER (WHERE plan IS NOT NULL) AS plan,
  arg_min(balance, rn) FILTER (WHERE balance IS NOT NULL) AS balance,
  coalesce(max(is_deleted) FILTER (WHERE rn = 1), false) AS is_deleted,
  max(version) FILTER (WHERE rn = 1) AS latest_version
FROM o GROUP BY account_id
