-- Each order's first insert, and the first report of its completion from then on.
WITH entries AS (
    SELECT order_id, changed_at AS entered_at, change_id AS entry_id FROM order_changes WHERE op = 'I'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) = 1
)
SELECT order_id, site, entered_at, changed_at AS reported_at,
       floor(date_diff('second', c.moment, d.moment) / 86400)::BIGINT AS lead_days
FROM order_changes
JOIN entries USING (order_id)
JOIN valid_dates d ON d.date_text = completed_at
LEFT JOIN valid_dates c ON c.date_text = created_at
WHERE op <> 'D' AND (changed_at, change_id) >= (entered_at, entry_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) = 1
