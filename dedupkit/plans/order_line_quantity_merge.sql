SELECT l_orderkey, l_linenumber,
  CAST(sum(CAST(l_quantity AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS total_quantity, count(*) AS lines
FROM lineitem GROUP BY l_orderkey, l_linenumber
