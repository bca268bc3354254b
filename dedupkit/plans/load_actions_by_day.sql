WITH days AS (SELECT *, (received_ts AT TIME ZONE 'UTC')::DATE AS load_day FROM user_actions),
firsts AS (SELECT action_id, min(load_day) AS first_day FROM days GROUP BY action_id)
SELECT load_day, count(*) AS received_rows, count(DISTINCT action_id) FILTER (first_day = load_day) AS new_actions,
  count(DISTINCT action_id) FILTER (first_day < load_day) AS known_actions
FROM days JOIN firsts USING (action_id) GROUP BY load_day
