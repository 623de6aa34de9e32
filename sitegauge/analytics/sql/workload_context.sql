-- For each order, the open orders and the recent lots of its site when it came in.
SELECT order_id, site, created_at,
       (SELECT count(*) FROM order_lifetimes other
        WHERE other.site = own.site AND other.created_ts < own.created_ts
          AND coalesce(other.completed_ts, 'infinity') > own.created_ts) AS open_ahead,
       (SELECT count(*) FROM dated_lots lot
        WHERE lot.site = own.site AND start_ts < own.created_ts
          AND start_ts >= own.created_ts - INTERVAL 30 DAY) AS recent_lots,
       lead_days
FROM order_lifetimes own
