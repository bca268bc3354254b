WITH purchases AS (
  SELECT site_id, (event_ts AT TIME ZONE 'UTC')::DATE AS day, currency, (received_ts AT TIME ZONE 'UTC')::DATE AS booked_day, amount FROM (
    SELECT * FROM user_actions QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY received_ts, batch_id,
      user_id NULLS LAST, site_id NULLS LAST, event_ts NULLS LAST, action NULLS LAST, currency NULLS LAST, amount NULLS LAST) = 1
  ) WHERE lower(trim(action, ' ' || chr(9) || chr(10) || chr(13))) = 'purchase'
),
booked AS (SELECT DISTINCT site_id, day, currency, booked_day FROM purchases)
SELECT b.site_id, b.day, b.currency, b.booked_day,
  coalesce(sum(amount) FILTER (p.booked_day = b.booked_day), 0)::DECIMAL(38,2) AS revenue_change,
  count(*) AS purchases, coalesce(sum(amount), 0)::DECIMAL(38,2) AS revenue, b.booked_day > b.day AS is_correction
FROM booked b JOIN purchases p ON p.site_id = b.site_id AND p.day = b.day AND p.currency IS NOT DISTINCT FROM b.currency AND p.booked_day <= b.booked_day
GROUP BY ALL
