-- Orders for every month and every site; null where the site has no rows that month.
WITH points AS (
    SELECT site, CAST(year_month || '-01' AS DATE) AS year_month_date, orders_count
    FROM monthly_kpis WHERE year_month <> 'NaT'
), sites AS (
    SELECT site, CAST(row_number() OVER (ORDER BY site) AS INTEGER) AS site_no FROM points GROUP BY site
), grid AS (
    SELECT unnest((SELECT list(DISTINCT year_month_date) FROM points)) AS year_month_date, * FROM sites
)
SELECT grid.*, orders_count FROM grid LEFT JOIN points USING (year_month_date, site)
