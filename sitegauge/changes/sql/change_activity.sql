-- The effects of the order changes, per site and month of change.
WITH states AS (
    SELECT DISTINCT order_id, changed_at, change_id, op <> 'D' AS present,
           if(present, site, NULL) AS place,
           if(present, c.moment, NULL) AS created_ts,
           if(present, d.moment, NULL) AS completed_ts,
           if(present AND isfinite(cost), cost, NULL)::DECIMAL(30, 6) AS amount
    FROM order_changes
    LEFT JOIN valid_dates c ON c.date_text = created_at
    LEFT JOIN valid_dates d ON d.date_text = completed_at
    WHERE order_id IS NOT NULL
    UNION ALL
    SELECT order_id, NULL, NULL, true, site, created_ts, completed_ts, amount
    FROM typed_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY completed_ts DESC NULLS LAST, amount DESC NULLS LAST, created_ts DESC NULLS LAST, site DESC NULLS LAST
    ) = 1
), compared AS (
    SELECT *, lag(states) OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, change_id) AS was FROM states
)
SELECT if(present, place, was.place) AS site, strftime(changed_at, '%Y-%m') AS year_month,
       count(*) AS change_count,
       count(*) FILTER (present AND was.present IS NOT TRUE) AS entered,
       count(*) FILTER (completed_ts IS NOT NULL AND was.completed_ts IS NULL) AS completed,
       count(*) FILTER (present AND completed_ts IS NULL AND was.completed_ts IS NOT NULL) AS reopened,
       count(*) FILTER (present AND was.present AND amount IS DISTINCT FROM was.amount) AS repriced,
       count(*) FILTER (present AND was.present AND created_ts IS DISTINCT FROM was.created_ts) AS redated,
       count(*) FILTER (present AND was.present AND place IS DISTINCT FROM was.place) AS moved_in,
       count(*) FILTER (was.present AND NOT present) AS deleted,
       count(*) FILTER (
           (present, place, created_ts, completed_ts, amount) IS NOT DISTINCT FROM
           (was.present IS TRUE, was.place, was.created_ts, was.completed_ts, was.amount)
       ) AS without_effect,
       coalesce(sum(amount - was.amount), 0)::DOUBLE AS net_repricing
FROM compared
WHERE changed_at IS NOT NULL
GROUP BY site, year_month
