-- The production KPIs of the site-months that have a lot.
SELECT site, year_month, avg_percent_complete, defects_total, production_count
FROM monthly_kpis SEMI JOIN typed_lots USING (site, year_month)
