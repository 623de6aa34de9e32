-- One row per version of an order, with its period of validity.
WITH compared AS (
    SELECT *, op <> 'D' AND (
               coalesce(lag(op) OVER history, 'D') = 'D'
               OR site IS DISTINCT FROM lag(site) OVER history
               OR created_at IS DISTINCT FROM lag(created_at) OVER history
               OR completed_at IS DISTINCT FROM lag(completed_at) OVER history
               OR cost IS DISTINCT FROM lag(cost) OVER history
           ) AS starts_version
    FROM (SELECT DISTINCT * FROM order_changes WHERE order_id IS NOT NULL)
    WINDOW history AS (PARTITION BY order_id ORDER BY changed_at, change_id)
), ended AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS valid_to
    FROM compared WHERE starts_version OR op = 'D'
)
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS version_no,
       site, created_at, completed_at, cost, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM ended
WHERE starts_version
