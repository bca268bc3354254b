WITH c AS (
  SELECT batch_id, attempt, declared_rows FROM delivery_batches WHERE status = 'committed'
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY attempt DESC) = 1
), n AS (SELECT batch_id, count(*) AS row_count FROM user_actions GROUP BY batch_id)
SELECT c.batch_id, c.attempt, c.declared_rows, coalesce(n.row_count, 0) AS row_count,
  CASE WHEN c.declared_rows IS NULL THEN 'undeclared' ELSE 'mismatch' END AS issue
FROM c LEFT JOIN n USING (batch_id)
WHERE c.declared_rows IS NULL OR c.declared_rows <> coalesce(n.row_count, 0)
