WITH pages AS (
  SELECT site_id, split_part(page_url, '?', 1) AS page, count(DISTINCT user_id) AS distinct_users
  FROM user_actions WHERE user_id IS NOT NULL AND page_url IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY site_id ORDER BY distinct_users DESC, page ASC) AS INTEGER) AS rank FROM pages
)
SELECT site_id, rank, page, distinct_users FROM ranked WHERE rank <= 10
