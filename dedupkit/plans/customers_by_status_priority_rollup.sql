SELECT CAST(grouping(o_orderstatus, o_orderpriority) AS INTEGER) AS level, o_orderstatus, o_orderpriority,
  count(DISTINCT o_custkey) AS customers
FROM orders GROUP BY ROLLUP (o_orderstatus, o_orderpriority)
