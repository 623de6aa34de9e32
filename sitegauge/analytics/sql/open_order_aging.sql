-- The orders open at the start of 2026, per site and age band.
WITH aged AS (
    SELECT site, amount, date_diff('second', created_ts, TIMESTAMP '2026-01-01') // 86400 AS age
    FROM dated_orders
    WHERE created_ts < '2026-01-01' AND (completed_ts IS NULL OR completed_ts >= '2026-01-01')
)
SELECT site,
       CASE WHEN age >= 365 THEN '365+' WHEN age >= 120 THEN '120-364' WHEN age >= 60 THEN '60-119'
            WHEN age >= 30 THEN '30-59' ELSE '0-29' END AS age_band,
       count(*) AS open_count,
       coalesce(sum(amount), 0)::DOUBLE AS open_cost,
       max(age) AS max_age_days,
       count(*) / sum(count(*)) OVER (PARTITION BY site) AS open_share
FROM aged
GROUP BY site, age_band
