-- Each order change once, with typed dates and its status.
SELECT DISTINCT change_id, order_id, op, changed_at, site, c.moment AS created_ts, d.moment AS completed_ts, cost,
       CASE WHEN op NOT IN ('I', 'U', 'D') THEN 'bad_op'
            WHEN order_id IS NULL THEN 'null_id'
            WHEN op <> 'D' AND c.moment IS NULL THEN 'bad_created'
            WHEN op <> 'D' AND cost < 0 THEN 'negative_cost'
            ELSE 'accepted' END AS status
FROM order_changes
LEFT JOIN valid_dates c ON c.date_text = created_at
LEFT JOIN valid_dates d ON d.date_text = completed_at
