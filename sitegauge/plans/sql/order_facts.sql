-- Every order with typed dates, lead time, completion flag and month.
SELECT order_id, site, created_ts, completed_ts,
       CASE WHEN NOT isnan(cost) THEN cost END AS cost,
       lead_days,
       CAST(completed_ts IS NOT NULL AS BIGINT) AS is_completed,
       year_month,
       CAST(date_trunc('month', created_ts) AS DATE) AS year_month_date
FROM typed_orders
