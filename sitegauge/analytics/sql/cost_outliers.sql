-- Orders more than five robust deviations from their site's median cost.
WITH centered AS (
    SELECT order_id, site, cost, median(cost) OVER (PARTITION BY site) AS site_median
    FROM work_orders WHERE site IS NOT NULL AND isfinite(cost)
), spread AS (
    SELECT *, median(abs(cost - site_median)) OVER (PARTITION BY site) AS site_mad FROM centered
)
SELECT *, (cost - site_median) / (1.4826 * site_mad) AS score FROM spread WHERE site_mad > 0 AND abs(score) > 5
