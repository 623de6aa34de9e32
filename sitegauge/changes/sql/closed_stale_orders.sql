-- The orders, with those left open since before 2025 completed after 120 days.
SELECT order_id, site, created_at,
       if(was_updated, strftime(created_ts + INTERVAL 120 DAY, '%Y-%m-%d'), completed_at) AS completed_at,
       cost, was_updated
FROM (SELECT *, coalesce(completed_at IS NULL AND created_ts < '2025-01-01', false) AS was_updated FROM typed_orders)
