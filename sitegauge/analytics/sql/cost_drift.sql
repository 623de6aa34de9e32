-- The greatest distance between the cost distributions of a site's consecutive years.
WITH roles AS (
    SELECT site, cost, unnest([0, 1]) AS age, year(created_ts) AS own_year FROM dated_orders WHERE isfinite(cost)
), shares AS (
    SELECT site, (own_year + age)::INT AS order_year,
           sum(1 - age) OVER pair AS n, sum(age) OVER pair AS m,
           sum(1 - age) OVER rising AS n_up_to, sum(age) OVER rising AS m_up_to
    FROM roles
    WINDOW pair AS (PARTITION BY site, own_year + age), rising AS (PARTITION BY site, own_year + age ORDER BY cost)
)
SELECT site, order_year, n::BIGINT AS order_count, m::BIGINT AS previous_count,
       max(abs(n_up_to / n - m_up_to / m)) AS distance,
       distance > 1.63 * sqrt((n + m) / (n * m)) AS drifted
FROM shares
WHERE n > 0 AND m > 0
GROUP BY site, order_year, n, m
