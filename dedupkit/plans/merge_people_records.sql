WITH RECURSIVE state AS (
  SELECT account_id, change_id, version, updated_ts, email, phone, display_name, country, plan, balance, is_deleted, merged_into, 1 AS feed FROM account_versions
  UNION ALL SELECT account_id, change_id, version, updated_ts, email, phone, display_name, country, plan, balance, is_deleted, merged_into, 0 FROM account_snapshot
),
newest AS (
  SELECT * FROM (
    SELECT * FROM state QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY version DESC NULLS LAST, updated_ts DESC NULLS LAST, change_id DESC, feed DESC) = 1
  ) WHERE NOT coalesce(is_deleted, false)
),
links AS (
  SELECT account_id, 'e:' || lower(nfc_normalize(trim(email, ' ' || chr(9) || chr(10) || chr(13)))) AS attr FROM newest
  WHERE trim(email, ' ' || chr(9) || chr(10) || chr(13)) <> ''
  UNION SELECT account_id, 'p:' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM newest WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
  UNION SELECT account_id, 'a:' || account_id FROM newest
  UNION SELECT account_id, 'a:' || merged_into FROM newest WHERE merged_into IN (SELECT account_id FROM newest)
),
edges AS (SELECT DISTINCT a.account_id AS src, b.account_id AS dst FROM links a JOIN links b USING (attr)),
reach(src, dst) AS (SELECT src, dst FROM edges UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst),
people AS (SELECT src AS account_id, min(dst) AS person_id FROM reach GROUP BY src)
SELECT person_id, count(*) AS accounts,
  arg_max(email, row(updated_ts, change_id, account_id)) FILTER (email IS NOT NULL) AS email,
  arg_max(phone, row(updated_ts, change_id, account_id)) FILTER (phone IS NOT NULL) AS phone,
  arg_max(display_name, row(updated_ts, change_id, account_id)) FILTER (display_name IS NOT NULL) AS display_name,
  arg_max(country, row(updated_ts, change_id, account_id)) FILTER (country IS NOT NULL) AS country,
  arg_max(plan, row(updated_ts, change_id, account_id)) FILTER (plan IS NOT NULL) AS plan,
  sum(balance)::DECIMAL(38,2) AS balance
FROM newest JOIN people USING (account_id) GROUP BY person_id
