-- Changes of unfinished lots that are followed by more than 14 days of silence.
WITH followed AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY prod_id ORDER BY changed_at, change_id) AS resumed_at
    FROM (SELECT DISTINCT * FROM lot_changes WHERE prod_id IS NOT NULL)
)
SELECT change_id, prod_id, site, percent_complete, changed_at AS silent_since, resumed_at
FROM followed
WHERE op <> 'D' AND percent_complete < 100
  AND coalesce(resumed_at, (SELECT max(changed_at) FROM lot_changes)) > changed_at + INTERVAL 14 DAY
