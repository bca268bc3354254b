WITH changes AS (
  SELECT * FROM (
    SELECT account_id, change_id, version, updated_ts AT TIME ZONE 'UTC' AS changed_at, plan, is_deleted, 1 AS feed FROM account_versions
    UNION ALL SELECT account_id, change_id, version, updated_ts AT TIME ZONE 'UTC', plan, is_deleted, 0 FROM account_snapshot
  ) QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY feed DESC) = 1
),
last AS (
  SELECT max(changed_at)::DATE AS day FROM (SELECT updated_ts AT TIME ZONE 'UTC' AS changed_at FROM account_versions UNION ALL SELECT updated_ts AT TIME ZONE 'UTC' FROM account_snapshot)
),
midnights AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-16', (SELECT day FROM last)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS midnight),
live AS (
  SELECT midnight::DATE AS day, account_id, plan FROM (
    SELECT midnight, account_id, plan, is_deleted FROM midnights JOIN changes ON changed_at <= midnight
    QUALIFY row_number() OVER (PARTITION BY midnight, account_id ORDER BY version DESC NULLS LAST, changed_at DESC, change_id DESC) = 1
  ) WHERE is_deleted IS NOT TRUE
),
both_ends AS (
  SELECT coalesce(s.day, (e.day - 1)::DATE) AS day, s.account_id IS NOT NULL AS lived, e.account_id IS NOT NULL AS lives, s.plan AS plan_before, e.plan AS plan_after
  FROM live s FULL JOIN live e ON e.account_id = s.account_id AND e.day = s.day + 1
),
ends AS (
  SELECT day, plan_before AS plan, 1 AS at_start, 0 AS opened, 0 AS moved_in, (NOT lives)::INT AS closed,
    (lives AND plan_before IS DISTINCT FROM plan_after)::INT AS moved_out, 0 AS at_end FROM both_ends WHERE lived
  UNION ALL
  SELECT day, plan_after, 0, (NOT lived)::INT, (lived AND plan_before IS DISTINCT FROM plan_after)::INT, 0, 0, 1 FROM both_ends WHERE lives
)
SELECT day, plan, sum(at_start)::BIGINT AS at_start, sum(opened)::BIGINT AS opened, sum(moved_in)::BIGINT AS moved_in,
  sum(closed)::BIGINT AS closed, sum(moved_out)::BIGINT AS moved_out, sum(at_end)::BIGINT AS at_end
FROM ends WHERE day BETWEEN DATE '2026-03-16' AND (SELECT day FROM last) GROUP BY day, plan
