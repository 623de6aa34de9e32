-- Order KPIs as published, except for the last quarter of 2025, which comes from corrected orders.
SELECT site, year_month, orders_count, completed_count, avg_lead_days, cost_total, completion_rate,
       state = 'current' AS rebuilt
FROM kpi_states SEMI JOIN order_states USING (state, site, year_month)
WHERE (state = 'current') = (year_month IN ('2025-10', '2025-11', '2025-12'))
