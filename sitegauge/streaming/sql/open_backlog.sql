-- Each site's open orders after all changes.
SELECT site, count(*) AS open_count, coalesce(sum(amount), 0)::DOUBLE AS open_cost, min(created_ts) AS oldest_created
FROM order_states
WHERE state = 'current' AND site IS NOT NULL AND completed_ts IS NULL
GROUP BY site
