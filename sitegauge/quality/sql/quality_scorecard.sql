-- The rows that break each check, per site and month.
WITH flagged AS (
    SELECT site, year_month, true AS is_order, order_id IS NULL AS null_id, created_at IS NULL AS null_date,
           count(order_id) OVER (PARTITION BY order_id) > 1 AS repeated, cost < 0 AS negative
    FROM typed_orders
    UNION ALL BY NAME
    SELECT site, year_month, false AS is_order, percent_complete < 0 OR percent_complete > 100 AS out_of_range
    FROM typed_lots
)
SELECT site, year_month,
       count(*) FILTER (is_order) AS order_rows,
       count(*) FILTER (NOT is_order) AS lot_rows,
       count(*) FILTER (null_id) AS null_ids,
       count(*) FILTER (null_date) AS null_created,
       count(*) FILTER (repeated) AS duplicate_ids,
       count(*) FILTER (negative) AS negative_costs,
       count(*) FILTER (out_of_range) AS percent_out_of_range,
       count(*) FILTER (null_id OR null_date OR repeated OR negative OR out_of_range) / count(*) AS bad_share
FROM flagged
GROUP BY site, year_month
