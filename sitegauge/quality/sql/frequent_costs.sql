-- The amounts that are on more than 0.2% of the orders with a finite cost.
SELECT cost, count(*) AS count_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total_count
FROM work_orders
WHERE isfinite(cost)
GROUP BY cost
QUALIFY count_estimate > 0.002 * total_count
