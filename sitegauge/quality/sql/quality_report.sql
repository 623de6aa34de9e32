-- The five checks with their numbers of violations.
SELECT *, violations = 0 AS passed
FROM (
    SELECT 1 AS rule_no, 'Nulls in orders.order_id' AS message, count(*) - count(order_id) AS violations
    FROM work_orders
    UNION ALL SELECT 2, 'Nulls in orders.created_at', count(*) - count(created_at) FROM work_orders
    UNION ALL SELECT 3, 'Duplicated order_id in orders', count(*) - count(DISTINCT [order_id]) FROM work_orders
    UNION ALL SELECT 4, 'Negative cost values found', count(*) FROM work_orders WHERE cost < 0
    UNION ALL SELECT 5, 'percent_complete out of range 0-100', count(*)
              FROM production_lots WHERE percent_complete < 0 OR percent_complete > 100
)
