SELECT block_name, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
  CAST(sum(hits * (copies - 1)) AS BIGINT) AS extra_hits
FROM (SELECT block_name, site_id, day, path, hits, bytes, revenue, count(*) AS copies FROM counter_blocks GROUP BY ALL)
GROUP BY block_name HAVING sum(copies) > count(*)
