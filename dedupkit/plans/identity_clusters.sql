WITH RECURSIVE live AS (
  SELECT * FROM (
    SELECT account_id, change_id, version, updated_ts, email, phone, display_name, country, plan, balance, is_deleted, merged_into, source FROM account_versions
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY version DESC NULLS LAST, updated_ts DESC NULLS LAST, change_id DESC) = 1
  ) WHERE NOT coalesce(is_deleted, false)
),
links AS (
  SELECT account_id, 'e:' || lower(nfc_normalize(trim(email, ' ' || chr(9) || chr(10) || chr(13)))) AS attr FROM live
  WHERE email IS NOT NULL AND trim(email, ' ' || chr(9) || chr(10) || chr(13)) <> ''
  UNION
  SELECT account_id, 'p:' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM live
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
),
edges AS (
  SELECT DISTINCT a.account_id AS src, b.account_id AS dst FROM links a JOIN links b USING (attr)
),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
),
comp AS (SELECT src AS account_id, min(dst) AS cluster_id FROM reach GROUP BY src)
SELECT l.account_id, coalesce(c.cluster_id, l.account_id) AS cluster_id,
  count(*) OVER (PARTITION BY coalesce(c.cluster_id, l.account_id)) AS cluster_size
FROM live l LEFT JOIN comp c USING (account_id)
