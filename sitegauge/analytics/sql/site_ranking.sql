-- Each month's sites ranked by volume, completion rate and lead time.
WITH months AS (
    SELECT site, year_month, count(order_id) AS orders_count,
           count(order_id) / sum(count(order_id)) OVER (PARTITION BY year_month) AS orders_share,
           count(completed_ts) / count(order_id) AS completion_rate,
           sum(lead_days) / count(lead_days) AS avg_lead_days
    FROM dated_orders GROUP BY site, year_month HAVING count(order_id) > 0
), ranked AS (
    SELECT *,
           (rank() OVER (PARTITION BY year_month ORDER BY orders_count DESC))::INT AS volume_rank,
           (rank() OVER (PARTITION BY year_month ORDER BY completion_rate DESC))::INT AS completion_rank,
           if(avg_lead_days IS NULL, NULL,
              rank() OVER (PARTITION BY year_month ORDER BY avg_lead_days NULLS LAST))::INT AS lead_rank
    FROM months
)
SELECT now.*, earlier.completion_rank - now.completion_rank AS rank_gain
FROM ranked now
LEFT JOIN ranked earlier
       ON earlier.site = now.site
      AND (earlier.year_month || '-01')::DATE + INTERVAL 1 MONTH = (now.year_month || '-01')::DATE
