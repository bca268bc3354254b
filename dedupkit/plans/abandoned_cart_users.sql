SELECT DISTINCT user_id, site_id FROM user_actions WHERE user_id IS NOT NULL AND lower(trim(action, ' ' || chr(9) || chr(10) || chr(13))) = 'add_to_cart'
EXCEPT
SELECT DISTINCT user_id, site_id FROM user_actions WHERE user_id IS NOT NULL AND lower(trim(action, ' ' || chr(9) || chr(10) || chr(13))) = 'purchase'
