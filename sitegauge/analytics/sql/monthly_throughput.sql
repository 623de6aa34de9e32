-- Orders created in each month against those completed in it.
WITH created AS (
    SELECT site, year_month, count(*) AS arrivals FROM dated_orders GROUP BY ALL
), completed AS (
    SELECT site, strftime(completed_ts, '%Y-%m') AS year_month, count(*) AS departures, sum(amount) AS amount,
           avg(lead_days) AS avg_lead_days
    FROM typed_orders WHERE site IS NOT NULL AND completed_ts IS NOT NULL GROUP BY 1, 2
)
SELECT site, year_month,
       coalesce(arrivals, 0) AS created_count,
       coalesce(departures, 0) AS completed_count,
       created_count - completed_count AS net_inflow,
       coalesce(amount, 0)::DOUBLE AS completed_cost,
       avg_lead_days
FROM created FULL JOIN completed USING (site, year_month)
