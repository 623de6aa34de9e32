-- Redeliveries, delays and overtaken changes per feed and day.
WITH changes AS (
    SELECT feed, change_id, id, changed_at, received_at, count(*) AS deliveries
    FROM (SELECT 'order_changes' AS feed, change_id, order_id AS id, changed_at, received_at FROM order_changes
          UNION ALL SELECT 'lot_changes', change_id, prod_id, changed_at, received_at FROM lot_changes)
    GROUP BY ALL
), compared AS (
    SELECT *, EXISTS (
        SELECT 1 FROM changes later
        WHERE later.feed = own.feed AND later.id = own.id AND later.received_at < own.received_at
          AND (later.changed_at, later.change_id) > (own.changed_at, own.change_id)
    ) AS overtaken
    FROM changes own
)
SELECT feed, changed_at::DATE AS change_date,
       count(*) AS change_count,
       (sum(deliveries) - count(*))::BIGINT AS redelivered_count,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_hour_count,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_day_count,
       floor(max(date_diff('microsecond', changed_at, received_at)) / 1000000)::BIGINT AS max_delay_seconds,
       count(*) FILTER (overtaken) AS overtaken_count
FROM compared
GROUP BY feed, change_date
