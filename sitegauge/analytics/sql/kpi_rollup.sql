-- Unrounded KPIs per month, quarter, year and all time, for each site and the company.
WITH periods AS (
    SELECT *, unnest([year_month, year_month[:4] || '-Q' || quarter(start_ts), year_month[:4], 'all']) AS period
    FROM dated_rows
), kpis AS (
    SELECT site, period,
           count(order_id) AS orders_count,
           count(completed_ts) AS completed_count,
           coalesce(avg(lead_days), 0) AS avg_lead_days,
           coalesce(sum(amount), 0)::DOUBLE AS cost_total,
           coalesce(avg(percent_complete), 0) AS avg_percent_complete,
           coalesce(sum(defects), 0)::BIGINT AS defects_total,
           count(prod_id) AS production_count,
           coalesce(count(completed_ts) / nullif(count(order_id), 0), 0) AS completion_rate
    FROM periods
    GROUP BY GROUPING SETS ((site, period), (period))
)
SELECT kpis.*, if(site IS NULL, (SELECT count(site) FROM staff), coalesce(employee_count, 0)) AS employee_count
FROM kpis LEFT JOIN headcounts USING (site)
