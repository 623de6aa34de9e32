-- Orders, lots and cost per employee for each site and year.
WITH years AS (
    SELECT site, year(start_ts)::INT AS report_year, count(order_id) AS orders_count,
           count(prod_id) AS production_count, coalesce(sum(amount), 0)::DOUBLE AS cost
    FROM dated_rows GROUP BY site, report_year
), company AS (
    SELECT report_year, sum(orders_count) / sum(employee_count) AS company_load
    FROM years JOIN headcounts USING (site) GROUP BY report_year
)
SELECT site, report_year, orders_count, production_count,
       coalesce(headcounts.employee_count, 0) AS employee_count,
       orders_count / headcounts.employee_count AS orders_per_employee,
       production_count / headcounts.employee_count AS lots_per_employee,
       cost / headcounts.employee_count AS cost_per_employee,
       orders_per_employee / nullif(company_load, 0) AS load_index
FROM years LEFT JOIN headcounts USING (site) LEFT JOIN company USING (report_year)
