-- The orders after all changes.
SELECT order_id, site, created_at, completed_at, cost FROM order_states WHERE state = 'current'
