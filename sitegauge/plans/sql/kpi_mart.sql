-- The full KPI table, apart from its run time.
SELECT monthly_kpis.*,
       TRY_CAST(year_month || '-01' AS DATE) AS year_month_date,
       coalesce(employee_count, 0) AS employee_count,
       (SELECT count(*) FROM supplier_list) AS supplier_count
FROM monthly_kpis LEFT JOIN headcounts USING (site)
