WITH content AS (
  SELECT batch_id, count(*) AS row_count,
    list_sort(list(md5(CAST(row(action_id, user_id, site_id, action, page_url, event_ts, amount, currency, tags, device) AS VARCHAR)))) AS bag
  FROM user_actions GROUP BY batch_id
), firsts AS (SELECT bag, min(batch_id) AS original_batch_id FROM content GROUP BY bag)
SELECT c.batch_id, f.original_batch_id, c.row_count FROM content c JOIN firsts f USING (bag)
WHERE c.batch_id <> f.original_batch_id
