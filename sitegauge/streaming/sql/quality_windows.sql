-- Bad changes per feed in 24-hour periods that start every six hours.
WITH changes AS (
    SELECT 'order_changes' AS feed, change_id, changed_at, order_id IS NULL AS no_id,
           created_at IS NULL AS no_start, cost < 0 AS bad_value
    FROM order_changes WHERE op <> 'D'
    UNION
    SELECT 'lot_changes', change_id, changed_at, prod_id IS NULL,
           start_date IS NULL, percent_complete < 0 OR percent_complete > 100
    FROM lot_changes WHERE op <> 'D'
), periods AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, changed_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start FROM changes
)
SELECT feed, window_start,
       count(*) AS change_count,
       count(*) FILTER (no_id) AS null_ids,
       count(*) FILTER (no_start) AS null_starts,
       count(*) FILTER (bad_value) AS bad_values,
       count(*) FILTER (no_id OR no_start OR bad_value) AS bad_count,
       50 * bad_count > change_count AS alert
FROM periods
GROUP BY feed, window_start
