WITH live AS (
  SELECT * FROM (
    SELECT account_id, change_id, version, updated_ts, email, phone, display_name, country, plan, balance, is_deleted, merged_into, source FROM account_versions
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY version DESC NULLS LAST, updated_ts DESC NULLS LAST, change_id DESC) = 1
  ) WHERE NOT coalesce(is_deleted, false)
), e AS (
  SELECT account_id, lower(nfc_normalize(trim(email, ' ' || chr(9) || chr(10) || chr(13)))) AS email FROM live
)
SELECT email, count(*) AS accounts, list_sort(list(account_id)) AS account_ids
FROM e WHERE email IS NOT NULL AND email <> '' GROUP BY email HAVING count(*) >= 2
