-- The KPI table once all orders and lots have arrived.
SELECT monthly_kpis.*, coalesce(employee_count, 0) AS employee_count,
       (SELECT count(*) FROM supplier_list) AS supplier_count
FROM monthly_kpis LEFT JOIN headcounts USING (site)
