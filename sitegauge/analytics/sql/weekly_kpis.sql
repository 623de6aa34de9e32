-- The KPIs per site and ISO week.
SELECT site, date_trunc('week', start_ts)::DATE AS week_start, strftime(start_ts, '%G-W%V') AS iso_week,
       count(order_id) AS orders_count,
       count(completed_ts) AS completed_count,
       round_even(coalesce(sum(lead_days) / count(lead_days), 0) * 100, 0) / 100 AS avg_lead_days,
       coalesce(sum(amount), 0)::DOUBLE AS cost_total,
       round_even(coalesce(sum(percent_complete) / count(percent_complete), 0) * 100, 0) / 100
           AS avg_percent_complete,
       coalesce(sum(defects), 0)::BIGINT AS defects_total,
       count(prod_id) AS production_count,
       round_even(coalesce(count(completed_ts) / nullif(count(order_id), 0), 0) * 1000, 0) / 1000
           AS completion_rate
FROM dated_rows
GROUP BY site, week_start, iso_week
