-- How many values of each date column are null, empty, valid and malformed.
WITH cells AS (
    SELECT 'work_orders' AS table_name, 'created_at' AS column_name, created_at AS value FROM work_orders
    UNION ALL SELECT 'work_orders', 'completed_at', completed_at FROM work_orders
    UNION ALL SELECT 'order_changes', 'created_at', created_at FROM order_changes
    UNION ALL SELECT 'order_changes', 'completed_at', completed_at FROM order_changes
    UNION ALL SELECT 'production_lots', 'start_date', start_date FROM production_lots
    UNION ALL SELECT 'lot_changes', 'start_date', start_date FROM lot_changes
)
SELECT table_name, column_name,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(moment) AS valid_count,
       count(*) - null_count - empty_count - valid_count AS malformed_count,
       min(moment) AS earliest,
       max(moment) AS latest,
       malformed_count > 0 AND column_name <> 'completed_at' AS blocks_run
FROM cells LEFT JOIN valid_dates ON date_text = value
GROUP BY table_name, column_name
