-- The KPI rows with their row numbers in their site's sheet.
SELECT 1 + row_number() OVER (PARTITION BY site ORDER BY year_month) AS sheet_row, * FROM monthly_kpis
