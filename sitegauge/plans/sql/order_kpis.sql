-- The order KPIs of the site-months that have an order.
SELECT site, year_month, orders_count, completed_count, avg_lead_days, cost_total, completion_rate
FROM monthly_kpis SEMI JOIN typed_orders USING (site, year_month)
