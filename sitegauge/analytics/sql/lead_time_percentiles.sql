-- Exact lead time percentiles per month, for each site and the company.
SELECT site, year_month, count(*) AS order_count, min(lead_days) AS min_days,
       quantile_cont(lead_days, 0.5) AS p50_days,
       quantile_cont(lead_days, 0.9) AS p90_days,
       quantile_cont(lead_days, 0.99) AS p99_days,
       max(lead_days) AS max_days
FROM dated_orders
WHERE lead_days IS NOT NULL
GROUP BY GROUPING SETS ((site, year_month), (year_month))
