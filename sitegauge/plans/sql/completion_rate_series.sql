-- The points of each site's completion rate line.
SELECT site,
       CAST(row_number() OVER (PARTITION BY site ORDER BY year_month) AS INTEGER) AS point_no,
       CAST(year_month || '-01' AS DATE) AS year_month_date,
       completion_rate
FROM monthly_kpis
WHERE year_month <> 'NaT'
