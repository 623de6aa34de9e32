-- The first three KPI rows by site and month.
SELECT CAST(row_number() OVER (ORDER BY site, year_month) AS INTEGER) AS row_no, *
FROM monthly_kpis
QUALIFY row_no <= 3
