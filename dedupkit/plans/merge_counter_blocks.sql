SELECT site_id, day, path, CAST(sum(hits) AS BIGINT) AS hits, CAST(sum(bytes) AS BIGINT) AS bytes,
  CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(DISTINCT block_name) AS blocks, count(*) AS row_count
FROM counter_blocks GROUP BY site_id, day, path
