-- Nulls, distinct values, ranges and lengths of every source column.
WITH cells AS (
    SELECT 'work_orders' AS table_name,
           unnest(['order_id', 'site', 'created_at', 'completed_at', 'cost']) AS column_name,
           unnest([order_id::TEXT, site, created_at, completed_at, if(isnan(cost), NULL, cost + 0.0)::TEXT]) AS value
    FROM work_orders
    UNION ALL
    SELECT 'production_lots', unnest(['prod_id', 'site', 'start_date', 'percent_complete', 'defects']),
           unnest([prod_id::TEXT, site, start_date, percent_complete::TEXT, defects::TEXT])
    FROM production_lots
    UNION ALL
    SELECT 'site_teams', unnest(['emp_id', 'name', 'site']), unnest([emp_id::TEXT, name, site]) FROM site_teams
    UNION ALL
    SELECT 'staff', unnest(['emp_id', 'name', 'site']), unnest([emp_id::TEXT, name, site]) FROM staff
    UNION ALL
    SELECT 'supplier_list', unnest(['supplier_id', 'name']), unnest([supplier_id::TEXT, name]) FROM supplier_list
), counted AS (
    SELECT *,
           column_name IN ('site', 'created_at', 'completed_at', 'start_date', 'name') AS is_text,
           count(value) OVER (PARTITION BY table_name, column_name, value) AS frequency
    FROM cells
)
SELECT table_name, column_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       max(frequency) AS top_count,
       min(TRY_CAST(value AS DOUBLE)) FILTER (NOT is_text) AS min_value,
       max(TRY_CAST(value AS DOUBLE)) FILTER (NOT is_text) AS max_value,
       max(length(value)) FILTER (is_text) AS max_length
FROM counted
GROUP BY table_name, column_name
