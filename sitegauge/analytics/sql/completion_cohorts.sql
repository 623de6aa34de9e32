-- The share of each month's orders completed within each horizon that has passed.
SELECT site, year_month, horizon_days,
       count(*) AS eligible_count,
       count(*) FILTER (completed_ts <= created_ts + to_days(horizon_days)) AS completed_count,
       completed_count / eligible_count AS completed_share
FROM (SELECT *, unnest([30, 60, 90, 120]) AS horizon_days FROM order_lifetimes)
WHERE created_ts + to_days(horizon_days) <= '2026-01-01'
GROUP BY site, year_month, horizon_days
