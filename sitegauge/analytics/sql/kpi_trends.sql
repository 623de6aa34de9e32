-- Each site's months without gaps, with changes over time.
WITH calendar AS (
    SELECT site,
           strftime(unnest(generate_series(date_trunc('month', min(created_ts)), max(created_ts), INTERVAL 1 MONTH)),
                    '%Y-%m') AS year_month
    FROM dated_orders GROUP BY site
), months AS (
    SELECT site, year_month, count(order_id) AS orders_count, count(completed_ts) AS completed,
           coalesce(sum(amount), 0) AS amount
    FROM calendar LEFT JOIN dated_orders USING (site, year_month)
    GROUP BY site, year_month
)
SELECT site, year_month, orders_count, amount::DOUBLE AS cost_total,
       orders_count - lag(orders_count) OVER series AS orders_change,
       orders_count / nullif(lag(orders_count, 12) OVER series, 0) AS orders_yoy_ratio,
       coalesce(sum(completed) OVER recent / nullif(sum(orders_count) OVER recent, 0), 0) AS completion_rate_3m,
       (sum(amount) OVER (PARTITION BY site, year_month[:4] ORDER BY year_month))::DOUBLE AS cost_ytd
FROM months
WINDOW series AS (PARTITION BY site ORDER BY year_month),
       recent AS (PARTITION BY site ORDER BY year_month ROWS 2 PRECEDING)
