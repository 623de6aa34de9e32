-- The five most expensive orders of each site and month.
SELECT site, year_month,
       (row_number() OVER (PARTITION BY site, year_month ORDER BY cost DESC, order_id NULLS LAST))::INT AS place,
       order_id, cost,
       cost / sum(cost) OVER (PARTITION BY site, year_month) AS cost_share
FROM dated_orders
WHERE isfinite(cost) AND cost > 0
QUALIFY place <= 5
