-- The ranges missing between neighbouring ids.
WITH ids AS (
    SELECT 'work_orders' AS table_name, order_id AS id FROM work_orders
    UNION SELECT 'production_lots', prod_id FROM production_lots
), neighbours AS (
    SELECT *, lead(id) OVER (PARTITION BY table_name ORDER BY id) AS next_id FROM ids WHERE id IS NOT NULL
)
SELECT table_name, id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - id - 1 AS missing_count
FROM neighbours
WHERE next_id - id > 1
