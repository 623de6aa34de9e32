-- The KPIs per site and month.
SELECT * FROM monthly_kpis
