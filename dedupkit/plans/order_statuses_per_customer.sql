SELECT o_custkey,
  coalesce(string_agg(DISTINCT o_orderstatus, ',' ORDER BY o_orderstatus), '') AS statuses
FROM orders GROUP BY o_custkey
