-- Monthly defects per lot against each site's upper control limit.
WITH months AS (
    SELECT site, year_month, count(*) AS lot_count, sum(defects)::BIGINT AS defects_total,
           avg(defects) AS defects_per_lot
    FROM dated_lots WHERE defects >= 0 GROUP BY site, year_month
), sites AS (
    SELECT site, avg(defects) AS site_rate FROM dated_lots WHERE defects >= 0 GROUP BY site
)
SELECT *, site_rate + 3 * sqrt(site_rate / lot_count) AS upper_limit,
       defects_per_lot > upper_limit + 0.000001 AS out_of_control
FROM months JOIN sites USING (site)
