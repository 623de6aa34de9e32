-- Each site's lots by band of progress.
SELECT site,
       CASE WHEN percent_complete = 0 THEN 'not_started'
            WHEN percent_complete BETWEEN 1 AND 49 THEN 'early'
            WHEN percent_complete BETWEEN 50 AND 99 THEN 'advanced'
            WHEN percent_complete = 100 THEN 'finished'
            WHEN percent_complete IS NOT NULL THEN 'invalid'
            ELSE 'unknown' END AS band,
       count(*) AS lot_count,
       count(*) / sum(count(*)) OVER (PARTITION BY site) AS lot_share,
       coalesce(sum(defects), 0)::BIGINT AS defects_total,
       avg(floor(date_diff('second', start_ts, TIMESTAMP '2026-01-01') / 86400)) AS avg_age_days
FROM typed_lots
WHERE site IS NOT NULL
GROUP BY site, band
