WITH changes AS (
  SELECT * FROM (
    SELECT account_id, change_id, version, updated_ts, email, phone, display_name, country, plan, balance, is_deleted, 1 AS feed FROM account_versions
    UNION ALL SELECT account_id, change_id, version, updated_ts, email, phone, display_name, country, plan, balance, is_deleted, 0 FROM account_snapshot
  ) QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY feed DESC) = 1
),
in_force AS (
  SELECT * FROM changes c WHERE NOT EXISTS (
    SELECT 1 FROM changes o WHERE o.account_id = c.account_id AND o.updated_ts <= c.updated_ts AND (
      coalesce(o.version, -9e18::BIGINT) > coalesce(c.version, -9e18::BIGINT)
      OR (o.version IS NOT DISTINCT FROM c.version AND (o.updated_ts > c.updated_ts OR (o.updated_ts = c.updated_ts AND o.change_id > c.change_id)))))
),
compared AS (
  SELECT *, row(email, phone, display_name, country, plan, balance, is_deleted) AS record,
    lag(row(email, phone, display_name, country, plan, balance, is_deleted)) OVER w AS previous, row_number() OVER w AS nth
  FROM in_force WINDOW w AS (PARTITION BY account_id ORDER BY updated_ts)
)
SELECT account_id, updated_ts AS valid_from, lead(updated_ts) OVER (PARTITION BY account_id ORDER BY updated_ts) AS valid_to,
  email, phone, display_name, country, plan, balance, is_deleted
FROM compared WHERE nth = 1 OR record IS DISTINCT FROM previous
