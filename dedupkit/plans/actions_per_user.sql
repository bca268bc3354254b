SELECT user_id, list_sort(list(DISTINCT lower(trim(action, ' ' || chr(9) || chr(10) || chr(13))))) AS actions, CAST(count(DISTINCT lower(trim(action, ' ' || chr(9) || chr(10) || chr(13)))) AS INTEGER) AS n_actions
FROM user_actions WHERE user_id IS NOT NULL GROUP BY user_id
