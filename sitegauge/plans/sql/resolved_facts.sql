-- Every order and lot with its site's headcount and its days.
SELECT fact_table, row_id, site, coalesce(employee_count, 0) AS employee_count,
       CAST(start_ts AS DATE) AS start_day, year_month, CAST(completed_ts AS DATE) AS completed_day,
       lead_days, CASE WHEN NOT isnan(cost) THEN cost END AS cost, percent_complete, defects
FROM (
    SELECT *, 'orders' AS fact_table, order_id AS row_id, created_ts AS start_ts FROM typed_orders
    UNION ALL BY NAME SELECT *, 'production' AS fact_table, prod_id AS row_id FROM typed_lots
)
LEFT JOIN headcounts USING (site)
