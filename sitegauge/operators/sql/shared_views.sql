-- Typed views of the input tables, which the statements in all sql folders may use.
WITH date_texts AS (
    SELECT unnest([created_at, completed_at]) AS date_text FROM work_orders
    UNION SELECT unnest([created_at, completed_at]) FROM order_changes
    UNION SELECT start_date FROM production_lots
    UNION SELECT start_date FROM lot_changes
), valid_dates AS (
    SELECT date_text, TRY_CAST(date_text AS TIMESTAMP) AS moment
    FROM date_texts
    WHERE regexp_full_match(date_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
      AND date_text >= '0001'
      AND TRY_CAST(date_text AS TIMESTAMP) IS NOT NULL
), last_order_changes AS (
    SELECT * FROM order_changes WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
), last_lot_changes AS (
    SELECT * FROM lot_changes WHERE prod_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prod_id ORDER BY changed_at DESC, change_id DESC) = 1
),
-- Orders and lots in two states: as 'extracted', and 'current' after all changes.
order_states AS (
    SELECT o.*, c.moment AS created_ts, d.moment AS completed_ts,
           CAST(floor(date_diff('second', c.moment, d.moment) / 86400) AS BIGINT) AS lead_days,
           coalesce(strftime(c.moment, '%Y-%m'), 'NaT') AS year_month,
           CASE WHEN isfinite(cost) THEN CAST(cost AS DECIMAL(30, 6)) END AS amount
    FROM (
        SELECT 'extracted' AS state, * FROM work_orders
        UNION ALL SELECT 'current', * FROM work_orders ANTI JOIN last_order_changes USING (order_id)
        UNION ALL SELECT 'current', order_id, site, created_at, completed_at, cost
                  FROM last_order_changes WHERE op <> 'D'
    ) o
    LEFT JOIN valid_dates c ON c.date_text = created_at
    LEFT JOIN valid_dates d ON d.date_text = completed_at
), lot_states AS (
    SELECT l.*, moment AS start_ts, coalesce(strftime(moment, '%Y-%m'), 'NaT') AS year_month
    FROM (
        SELECT 'extracted' AS state, * FROM production_lots
        UNION ALL SELECT 'current', * FROM production_lots ANTI JOIN last_lot_changes USING (prod_id)
        UNION ALL SELECT 'current', prod_id, site, start_date, percent_complete, defects
                  FROM last_lot_changes WHERE op <> 'D'
    ) l
    LEFT JOIN valid_dates ON date_text = start_date
), typed_orders AS (
    SELECT * EXCLUDE (state) FROM order_states WHERE state = 'extracted'
), typed_lots AS (
    SELECT * EXCLUDE (state) FROM lot_states WHERE state = 'extracted'
), dated_orders AS (
    SELECT * FROM typed_orders WHERE site IS NOT NULL AND created_ts IS NOT NULL
), dated_lots AS (
    SELECT * FROM typed_lots WHERE site IS NOT NULL AND start_ts IS NOT NULL
), dated_rows AS (
    SELECT *, created_ts AS start_ts FROM dated_orders UNION ALL BY NAME SELECT * FROM dated_lots
), order_lifetimes AS (
    SELECT * FROM dated_orders WHERE completed_ts IS NULL OR completed_ts >= created_ts
), kpi_states AS (
    SELECT state, site, year_month,
           count(order_id) AS orders_count,
           count(completed_ts) AS completed_count,
           round_even(coalesce(sum(lead_days) / count(lead_days), 0) * 100, 0) / 100 AS avg_lead_days,
           CAST(coalesce(sum(amount), 0) AS DOUBLE) AS cost_total,
           round_even(coalesce(sum(percent_complete) / count(percent_complete), 0) * 100, 0) / 100
               AS avg_percent_complete,
           CAST(coalesce(sum(defects), 0) AS BIGINT) AS defects_total,
           count(prod_id) AS production_count,
           round_even(coalesce(count(completed_ts) / nullif(count(order_id), 0), 0) * 1000, 0) / 1000
               AS completion_rate
    FROM (SELECT * FROM order_states UNION ALL BY NAME SELECT * FROM lot_states)
    WHERE site IS NOT NULL
    GROUP BY state, site, year_month
), monthly_kpis AS (
    SELECT * EXCLUDE (state) FROM kpi_states WHERE state = 'extracted'
), headcounts AS (
    SELECT site, count(*) AS employee_count FROM staff WHERE site IS NOT NULL GROUP BY site
)
