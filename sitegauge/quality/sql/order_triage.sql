-- Every order with the reasons to hold it back.
SELECT order_id, site, created_at, completed_at, cost,
       concat_ws(',',
           CASE WHEN order_id IS NULL THEN 'null_id' END,
           CASE WHEN created_at IS NULL THEN 'null_created' END,
           CASE WHEN count(order_id) OVER (PARTITION BY order_id) > 1 THEN 'duplicate_id' END,
           CASE WHEN cost < 0 THEN 'negative_cost' END,
           CASE WHEN site IS NULL THEN 'null_site' END,
           CASE WHEN created_at IS NOT NULL AND created_ts IS NULL THEN 'bad_created' END,
           CASE WHEN completed_at <> '' AND completed_ts IS NULL THEN 'bad_completed' END,
           CASE WHEN completed_ts < created_ts THEN 'ends_before_start' END
       ) AS reasons,
       CASE WHEN reasons = '' THEN 'clean' ELSE 'quarantine' END AS destination
FROM typed_orders
