SELECT a.action_id, a.batch_id, a.user_id, a.site_id, a.action, a.page_url, a.event_ts, a.received_ts, a.amount, a.currency, a.tags, a.device,
  CASE WHEN NOT EXISTS (SELECT 1 FROM delivery_batches d WHERE d.batch_id = a.batch_id) THEN 'unknown_batch'
       WHEN EXISTS (SELECT 1 FROM delivery_batches d WHERE d.batch_id = a.batch_id AND d.status = 'open') THEN 'open'
       ELSE 'aborted' END AS reason
FROM user_actions a
WHERE NOT EXISTS (SELECT 1 FROM delivery_batches d WHERE d.batch_id = a.batch_id AND d.status = 'committed')
