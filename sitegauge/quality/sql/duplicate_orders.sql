-- Repeated order ids, the columns in which their rows differ, and the cost that the repeats add.
SELECT order_id,
       count(*) AS row_count,
       count(DISTINCT (site, created_at, completed_at, cost)) AS version_count,
       concat_ws(',',
           CASE WHEN count(DISTINCT [site]) > 1 THEN 'site' END,
           CASE WHEN count(DISTINCT [created_at]) > 1 THEN 'created_at' END,
           CASE WHEN count(DISTINCT [completed_at]) > 1 THEN 'completed_at' END,
           CASE WHEN count(DISTINCT [cost]) > 1 THEN 'cost' END
       ) AS differing,
       CAST(coalesce(sum(amount) - max(amount), 0) AS DOUBLE) AS excess_cost
FROM typed_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
