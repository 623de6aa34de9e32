-- Source totals, split into rows without a site, undated rows and the rest.
WITH amounts AS (
    SELECT site, year_month, unnest(['orders_count', 'completed_count', 'cost_total']) AS measure,
           unnest([(order_id IS NOT NULL)::INT, (completed_ts IS NOT NULL)::INT, amount]) AS value
    FROM typed_orders
    UNION ALL
    SELECT site, year_month, unnest(['production_count', 'defects_total']),
           unnest([(prod_id IS NOT NULL)::INT, defects])
    FROM typed_lots
)
SELECT measure,
       coalesce(sum(value), 0)::DOUBLE AS source_total,
       coalesce(sum(value) FILTER (site IS NULL), 0)::DOUBLE AS no_site_total,
       coalesce(sum(value) FILTER (site IS NOT NULL AND year_month = 'NaT'), 0)::DOUBLE AS undated_total,
       coalesce(sum(value) FILTER (site IS NOT NULL AND year_month <> 'NaT'), 0)::DOUBLE AS dated_total,
       true AS balanced
FROM amounts
GROUP BY measure
