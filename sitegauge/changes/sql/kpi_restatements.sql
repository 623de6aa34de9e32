-- The site-months whose order figures differ after the changes.
WITH figures AS (
    SELECT state, site, year_month, count(order_id) AS ids, count(completed_ts) AS completed,
           coalesce(sum(amount), 0)::DOUBLE AS cost
    FROM order_states WHERE site IS NOT NULL GROUP BY ALL
)
SELECT site, year_month,
       CASE WHEN was.ids IS NULL THEN 'added' WHEN now.ids IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       was.ids AS old_orders, now.ids AS new_orders,
       was.completed AS old_completed, now.completed AS new_completed,
       was.cost AS old_cost, now.cost AS new_cost
FROM (SELECT * FROM figures WHERE state = 'extracted') was
FULL JOIN (SELECT * FROM figures WHERE state = 'current') now USING (site, year_month)
WHERE was.ids IS DISTINCT FROM now.ids OR was.completed <> now.completed OR abs(was.cost - now.cost) > 0.005
