-- Each site's open orders at the end of every day through 2025.
WITH calendar AS (
    SELECT site, unnest(generate_series(min(created_ts)::DATE, DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS report_date
    FROM order_lifetimes GROUP BY site
), arrivals AS (
    SELECT site, created_ts::DATE AS report_date, count(*) AS came, sum(amount) AS cost_in
    FROM order_lifetimes GROUP BY ALL
), departures AS (
    SELECT site, completed_ts::DATE AS report_date, count(*) AS went, sum(amount) AS cost_out
    FROM order_lifetimes GROUP BY ALL
)
SELECT site, report_date, coalesce(came, 0) AS opened, coalesce(went, 0) AS closed,
       (sum(coalesce(came, 0) - coalesce(went, 0)) OVER so_far)::BIGINT AS open_count,
       (sum(coalesce(cost_in, 0) - coalesce(cost_out, 0)) OVER so_far)::DOUBLE AS open_cost
FROM calendar LEFT JOIN arrivals USING (site, report_date) LEFT JOIN departures USING (site, report_date)
WINDOW so_far AS (PARTITION BY site ORDER BY report_date)
