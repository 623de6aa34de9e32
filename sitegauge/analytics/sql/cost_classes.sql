-- Each site's ABC classes, by the share of its cost that strictly greater amounts make up.
WITH shares AS (
    SELECT site, cost, amount, sum(amount) OVER (PARTITION BY site) AS site_total,
           site_total - sum(amount) OVER (PARTITION BY site ORDER BY cost) AS greater
    FROM typed_orders WHERE site IS NOT NULL AND isfinite(cost) AND cost > 0
)
SELECT site,
       CASE WHEN greater * 100 < site_total * 80 THEN 'A' WHEN greater * 100 < site_total * 95 THEN 'B' ELSE 'C' END
           AS cost_class,
       count(*) AS order_count,
       sum(amount)::DOUBLE AS cost_total,
       min(cost) AS min_cost,
       sum(amount) / max(site_total) AS cost_share
FROM shares
GROUP BY site, cost_class
