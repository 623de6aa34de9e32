-- Per site and lag, the correlation of monthly defects with later lead times.
WITH defects AS (
    SELECT site, date_trunc('month', start_ts) AS started, avg(defects) AS x
    FROM dated_lots WHERE defects >= 0 GROUP BY ALL
), leads AS (
    SELECT site, date_trunc('month', created_ts) AS created, avg(lead_days) AS y
    FROM dated_orders WHERE lead_days >= 0 GROUP BY ALL
)
SELECT site, date_diff('month', started, created)::INT AS lag_months, count(*) AS pair_count,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM defects JOIN leads USING (site)
WHERE lag_months BETWEEN 0 AND 3
GROUP BY site, lag_months
HAVING count(*) >= 6
