-- Each site's Kaplan-Meier curve of open orders, observed until the start of 2026.
WITH durations AS (
    SELECT site, coalesce(completed_ts < '2026-01-01', false) AS done,
           date_diff('second', created_ts, if(done, completed_ts, TIMESTAMP '2026-01-01')) // 86400 AS duration_days
    FROM order_lifetimes WHERE created_ts < '2026-01-01'
), steps AS (
    SELECT site, duration_days,
           (sum(count(*)) OVER (PARTITION BY site ORDER BY duration_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (done) AS completed_count
    FROM durations GROUP BY site, duration_days
)
SELECT *, product(1 - completed_count / at_risk) OVER (PARTITION BY site ORDER BY duration_days) AS open_share
FROM steps
WHERE completed_count > 0
