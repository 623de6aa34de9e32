-- Each site's production figures at four monthly closes.
WITH closes AS (
    SELECT [DATE '2026-01-01', DATE '2026-02-01', DATE '2026-03-01', DATE '2026-04-01'] AS days
), deciding AS (
    SELECT * FROM (SELECT *, unnest((SELECT days FROM closes)) AS as_of FROM lot_changes)
    WHERE prod_id IS NOT NULL AND changed_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, prod_id ORDER BY changed_at DESC, change_id DESC) = 1
), lots AS (
    SELECT * FROM (SELECT *, unnest((SELECT days FROM closes)) AS as_of FROM production_lots) extracted
    ANTI JOIN deciding USING (as_of, prod_id)
    UNION ALL BY NAME SELECT * FROM deciding WHERE op <> 'D'
)
SELECT as_of, site,
       count(prod_id) AS production_count,
       count(*) FILTER (percent_complete < 100) AS unfinished_count,
       coalesce(avg(percent_complete), 0) AS avg_percent_complete,
       coalesce(sum(defects), 0)::BIGINT AS defects_total
FROM lots
WHERE site IS NOT NULL
GROUP BY as_of, site
